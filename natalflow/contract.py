"""The births contract: column names, forced types, required columns, ranges."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Contract:
    """A declared table contract, compiled by the cleaning and checking steps.

    integer_columns are parsed leniently into bigint, categorical_columns are
    rendered as strings, required columns must exist (they may be all null) and
    ranges are inclusive bounds checked in the given order, nulls passing.
    """

    columns: tuple[str, ...]
    required: tuple[str, ...]
    integer_columns: tuple[str, ...]
    categorical_columns: tuple[str, ...]
    ranges: tuple[tuple[str, int, int], ...]
    record_id_columns: tuple[str, ...] = field(default=())


# The births sheet contract: ten columns in this order, the first seven
# required; year and reporting period and both parents' ages are integers;
# sex and the education and certifier columns are categoricals; mother's age
# must lie in 10..60 and the year in 2000..2035 (checked in that order).
BIRTHS = Contract(
    columns=(
        "ano",
        "periodo_de_reporte",
        "sexo",
        "fecha_nacimiento",
        "edad_madre",
        "municipio_residencia",
        "edad_padre",
        "nivel_educativo_madre",
        "nivel_educativo_padre",
        "profesion_certificador",
    ),
    required=(
        "ano",
        "periodo_de_reporte",
        "sexo",
        "fecha_nacimiento",
        "edad_madre",
        "municipio_residencia",
        "edad_padre",
    ),
    integer_columns=("ano", "periodo_de_reporte", "edad_madre", "edad_padre"),
    categorical_columns=(
        "sexo",
        "nivel_educativo_madre",
        "nivel_educativo_padre",
        "profesion_certificador",
    ),
    ranges=(("edad_madre", 10, 60), ("ano", 2000, 2035)),
    record_id_columns=("consecutivo", "id_registro"),
)

# Sheet that holds the births inside each workbook (exact, case-sensitive).
BIRTHS_SHEET = "Nacimientos"

# Reasons a batch is rejected, in the order they are tested.
REJECT_REASONS = (
    "missing_sheet",
    "name_collision",
    "missing_columns",
    "fraction_in_integer",
    "edad_madre_range",
    "ano_range",
)

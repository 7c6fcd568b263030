"""Web captures judged by the URL lists that were in force when they were fetched.

Lists change: an entry is added, taken off and added again.  The dated changes of an entry become
intervals in which it is valid, and each capture is joined with the intervals that hold its fetch
time.  Both sides carry the month, so the join compares a capture with an entry's intervals of
one month and not with its whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
PATH = r"^[^:/?#]+://[^/?#]+/([^?#]*)"

INTERVALS_SQL = """
with changes as (
    select rtrim('/', lower(entry)) as entry, changed_at, trunc(changed_at, 'month') as month,
           max(struct(listed, verdict)) as state
    from {changes} where entry is not null and changed_at is not null
    group by 1, 2
), months as (
    select entry, month, lead(min(changed_at)) over (partition by entry order by month) as next_month_at
    from changes group by entry, month
), spans as (
    select entry, changed_at as valid_from, state,
           coalesce(lead(changed_at) over (partition by entry, month order by changed_at), next_month_at) as valid_until
    from changes join months using (entry, month)
)
select entry, state.verdict as verdict, valid_from, valid_until from spans where state.listed
"""

JUDGED_SQL = """
with known as (
    select *, explode(sequence(trunc(valid_from, 'month'), greatest(trunc(valid_from, 'month'), trunc(coalesce(valid_until, timestamp_micros({last})), 'month')), interval 1 month)) as month
    from {intervals} where valid_from <= timestamp_micros({last})
), asked as (
    select *, trunc(fetched_at, 'month') as month, explode_outer(covered_by) as entry from {captures}
)
select asked.page_id, asked.url, asked.fetched_at,
       max(if(verdict is null, null, struct(length(asked.entry) as size, asked.entry as entry, verdict, valid_from, valid_until))) as decisive
from asked left join known
  on asked.entry = known.entry and asked.month = known.month
 and fetched_at >= valid_from and (valid_until is null or fetched_at < valid_until)
group by asked.page_id, asked.url, asked.fetched_at
"""


def validity(changes: DataFrame) -> DataFrame:
    """Intervals in which entries are listed: entry, verdict, valid_from, valid_until (exclusive, null: still listed).

    `changes` has entry, changed_at, listed (false: taken off) and verdict (`block` or `allow`).
    An entry's changes are ordered within each month and the months are then linked, so an entry
    with very many changes is no single group.  Of changes at one time, an addition wins, and then
    `block`.  Changes without entry or time are left out.
    """
    return changes.sparkSession.sql(INTERVALS_SQL, changes=changes)


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Whether the entries active at its fetch time block each capture (page_id, url, fetched_at).

    An entry is a domain, which covers its subdomains, or a domain and the beginning of a path in
    whole steps (`example.org/shop/en`); slashes at its end don't count.  The longest active entry decides.  Returns blocked, and the deciding
    entry with its interval; without one, blocked is false and the rest null.  That also holds for
    captures without a URL, a host or a time.  Repeated captures are returned once.
    """
    labels = F.split(F.lower(F.regexp_extract("url", HOST, 1)), r"\.")
    steps = F.split(F.rtrim(F.lower(F.regexp_extract("url", PATH, 1)), F.lit("/")), "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat(F.lit("/"), F.array_join(F.slice(steps, 1, i), "/")))
    begun = F.flatten(F.transform(domains, lambda domain: F.transform(paths, lambda path: F.concat(domain, path))))
    asked = captures.select("page_id", "url", "fetched_at", F.concat(domains, begun).alias("covered_by"))
    last = captures.agg(F.unix_micros(F.max(F.col("fetched_at").cast("timestamp")))).first()[0]  # a number has no time zone
    judged = captures.sparkSession.sql(JUDGED_SQL, captures=asked, intervals=validity(changes), last=last or 0)
    return judged.select(
        "page_id", "url", "fetched_at", F.coalesce(F.col("decisive.verdict") == "block", F.lit(False)).alias("blocked"),
        "decisive.entry", "decisive.valid_from", "decisive.valid_until",
    )

"""Record selection as the extractor performs it, and its page log.

The extractor asks a remote service for pages of records above an id cursor.
Here the same selection is one parallel scan of the current snapshot with the
filters applied, so a full extract needs no paging loop and no sort. Paging is
still available as an operator (:func:`keyset_page`, :func:`next_cursor`), and
:func:`paged_extract_replay` reproduces the whole page sequence in a fixed
number of distributed passes instead of one job per page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.json_typing import json_field_text, spec_columns
from ludex.functions.scalars import date_to_epoch, iso_text, micros_since_epoch, snapshot_file_name, zero_pad_code
from ludex.operators.snapshots import CATALOG_SQL, committed_files, read_current_snapshot
from ludex.operators.tables import good, type_records
from ludex.session import cut_lineage, ensure_checkpoint_dir
from ludex.sources.landing import LandingTables
from ludex.specs import GAMES, spec_for

DEFAULT_CUTOFF = (2011, 1, 1)


def cutoff_seconds(year: int, month: int, day: int):
    """Epoch seconds at UTC midnight of a date; an impossible date raises."""
    return date_to_epoch(F.make_date(F.lit(year), F.lit(month), F.lit(day)))


def select_records(typed: DataFrame, entity: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Keep records with a positive id (and, for games, released on or after the cutoff), listed fields only."""
    spec = spec_for(entity)
    keep = F.col("id") > 0
    if spec.cutoff_field:
        keep = keep & (F.col(spec.cutoff_field) >= cutoff_seconds(*cutoff))
    return typed.where(keep).select(*spec.field_names)


def entity_extract(tables: LandingTables, entity: str = "companies", cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The listed fields of every current record with a positive id; games also pass the release cutoff."""
    typed = good(type_records(read_current_snapshot(tables, [entity]), spec_columns(spec_for(entity))))
    return select_records(typed, entity, cutoff)


def extract_games_since_cutoff(tables: LandingTables, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Current games with a positive id released on or after the cutoff date, thirteen raw fields."""
    return entity_extract(tables, GAMES.name, cutoff)


def keyset_page(selection: DataFrame, cursor: int = 0, limit: int = 500) -> DataFrame:
    """The ``limit`` smallest ids above ``cursor``, ascending, numbered from 1.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own
    ``limit`` smallest rows, so only ``limit`` rows per task are merged.
    """
    page = selection.where(F.col("id") > cursor).orderBy("id").limit(limit)
    w = Window.orderBy("id")
    return page.select(F.row_number().over(w).cast("int").alias("position"), "id", "name", "first_release_date")


def next_cursor(page: DataFrame) -> DataFrame:
    """The high-water mark of a page and its size; the cursor is NULL when the page is empty."""
    return page.agg(F.max("id").alias("next_cursor"), F.count(F.lit(1)).alias("page_rows"))


def paged_extract_replay(selection: DataFrame, limit: int = 500) -> DataFrame:
    """Every record the extractor's paging loop fetches, with its page number.

    Page 1 takes the ``limit`` smallest ids above 0; each next page starts above
    the greatest id of the previous one, so copies of a boundary id that did not
    fit are skipped. Pages always start at the first copy of an id, so with ids
    grouped (id, copies) and ``start`` the number of rows before a group, a page
    starting at group g ends in the last group h with start(h) <= start(g) +
    limit - 1, and the next page starts at group h + 1.

    The chain of page starts is followed by pointer doubling: log2(pages)
    rounds of joins over the groups instead of one job per page, so the work
    is distributed and the number of jobs does not grow with the data.
    """
    spark = selection.sparkSession
    ensure_checkpoint_dir(spark)
    groups = selection.where(F.col("id") > 0).groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    groups = _with_prefix_start(groups)  # id, copies, start, g (0-based group index)
    groups = groups.transform(cut_lineage)
    # next(g): first group after the last group whose start fits on a page beginning at g.
    ends = groups.select("g", (F.col("start") + F.lit(limit - 1)).alias("reach"))
    starts = groups.select(F.col("g").alias("h"), F.col("start").alias("h_start"))
    nxt = _last_at_or_below(ends, starts).select("g", (F.col("h") + 1).alias("next"))
    # Follow the chain from group 0: members[m] = page start number m.
    members = spark.createDataFrame([(0, 0)], "g long, page long").transform(cut_lineage)
    jump = nxt.select("g", F.col("next").alias("to")).transform(cut_lineage)
    step = 1
    size = 1
    while True:
        reached = members.join(jump, "g").select(F.col("to").alias("g"), (F.col("page") + step).alias("page"))
        members = members.unionByName(reached.join(groups.select("g"), "g", "left_semi")).distinct().transform(cut_lineage)
        grown = members.count()
        if grown == size:
            # Members hold every page start m < 2 * step; none was added, so the chain has ended.
            break
        size = grown
        jump = (
            jump.alias("a").join(jump.alias("b"), F.col("a.to") == F.col("b.g"), "left")
            .select(F.col("a.g"), F.coalesce(F.col("b.to"), F.col("a.to")).alias("to"))
            .transform(cut_lineage)
        )
        step *= 2
    # Rows of each page: groups from its start up to (not including) the next start; the last
    # group of a page contributes only the copies that fit.
    pages = members.join(nxt, "g").join(groups.select("g", "start"), "g").select(
        "page", F.col("g").alias("first_g"), F.col("start").alias("page_start")
    )
    on_page = _assign_page(groups, pages, limit)
    rows = on_page.select((F.col("page") + 1).cast("int").alias("page_no"), "id", F.explode(F.array_repeat(F.lit(1), F.col("take").cast("int"))).alias("_one"))
    return rows.select("page_no", "id")


def _with_prefix_start(groups: DataFrame) -> DataFrame:
    """Add ``start`` (rows before the group in id order) and ``g`` (group index), computed per range partition.

    Partition totals are summed over a small table of partitions, then each
    partition adds its offset, so no task holds all groups.
    """
    # Pinned by a checkpoint, so both uses below see the same partition numbers.
    ranged = groups.repartitionByRange("id").withColumn("_part", F.spark_partition_id()).transform(cut_lineage)
    totals = ranged.groupBy("_part").agg(F.sum("copies").alias("_rows"), F.count(F.lit(1)).alias("_groups"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_row_off"),
        F.coalesce(F.sum("_groups").over(before), F.lit(0)).alias("_group_off"),
    )
    within = Window.partitionBy("_part").orderBy("id")
    inner = ranged.withColumn("_rows_before", F.sum("copies").over(within) - F.col("copies")).withColumn(
        "_idx", F.row_number().over(within) - 1
    )
    out = inner.join(offsets, "_part")
    return out.select(
        "id", "copies",
        (F.col("_row_off") + F.col("_rows_before")).alias("start"),
        (F.col("_group_off") + F.col("_idx")).cast("long").alias("g"),
    )


def _last_at_or_below(queries: DataFrame, points: DataFrame) -> DataFrame:
    """For each (g, reach) the greatest point h with h_start <= reach (an as-of lookup).

    Both sides are tagged and sorted together by value; the last point seen is
    carried forward per range partition and across partitions, as in
    :func:`_with_prefix_start`.
    """
    q = queries.select(F.col("reach").alias("v"), F.lit(1).alias("kind"), F.col("g").alias("q"), F.lit(None).cast("long").alias("p"))
    p = points.select(F.col("h_start").alias("v"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("q"), F.col("h").alias("p"))
    both = q.unionByName(p).repartitionByRange("v", "kind").withColumn("_part", F.spark_partition_id()).transform(cut_lineage)
    within = Window.partitionBy("_part").orderBy("v", "kind").rowsBetween(Window.unboundedPreceding, 0)
    both = both.withColumn("_last", F.max("p").over(within))
    last_of_part = both.groupBy("_part").agg(F.max("p").alias("_pmax"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_of_part.select("_part", F.max("_pmax").over(before).alias("_carry"))
    out = both.where(F.col("kind") == 1).join(carry, "_part")
    return out.select(F.col("q").alias("g"), F.greatest("_last", "_carry").alias("h"))


def _assign_page(groups: DataFrame, pages: DataFrame, limit: int) -> DataFrame:
    """Give each group the page whose start is the greatest page start at or below it, and the copies taken."""
    starts = pages.select(F.col("first_g").alias("h_start"), F.col("first_g").alias("h"))
    queries = groups.select("g", F.col("g").alias("reach"))
    owner = _last_at_or_below(queries, starts).select("g", F.col("h").alias("first_g"))
    joined = groups.join(owner, "g").join(pages, "first_g")
    room = F.col("page_start") + F.lit(limit) - F.col("start")
    take = F.least(F.col("copies"), room)
    return joined.where(room > 0).select("page", "id", take.alias("take"))


def resume_extract_after_failure(fetch_log: DataFrame) -> DataFrame:
    """For runs whose last page failed: where to restart, pages and rows done, and when it failed."""
    last = F.max_by(F.struct("status", "cursor_in", "requested_at"), "page_no")
    ok = F.col("status") == "ok"
    runs = fetch_log.groupBy("run_id").agg(
        F.first("entity").alias("entity"),
        last.alias("last"),
        F.count(F.when(ok, F.lit(1))).alias("pages_done"),
        F.coalesce(F.sum(F.when(ok, F.col("page_rows").cast("long"))), F.lit(0)).cast("long").alias("rows_done"),
    )
    failed = runs.where(F.col("last.status").isin("http_error", "decode_error"))
    return failed.select(
        "run_id", "entity", F.col("last.cursor_in").alias("resume_cursor"), "pages_done", "rows_done",
        F.col("last.requested_at").cast("timestamp_ntz").alias("failed_at"),
    )


def extraction_run_summary(fetch_log: DataFrame) -> DataFrame:
    """Per run: pages, records, start and end, outcome, landing and records per second."""
    runs = fetch_log.groupBy("run_id").agg(
        F.first("entity").alias("entity"),
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum(F.col("page_rows").cast("long")), F.lit(0)).cast("long").alias("records"),
        F.min("requested_at").alias("_start"),
        F.max("requested_at").alias("_end"),
        F.max_by("status", "page_no").alias("_last_status"),
        F.max("landing_id").alias("landing_id"),
    )
    span = (micros_since_epoch(F.col("_end").cast("timestamp_ntz")) - micros_since_epoch(F.col("_start").cast("timestamp_ntz"))) / F.lit(1_000_000.0)
    outcome = F.when(F.col("_last_status") == "empty", "complete").otherwise(F.col("_last_status"))
    return runs.select(
        "run_id", "entity", "pages", "records",
        F.col("_start").cast("timestamp_ntz").alias("started_at"),
        F.col("_end").cast("timestamp_ntz").alias("ended_at"),
        outcome.alias("outcome"), "landing_id",
        F.when(span > 0, F.col("records") / span).alias("records_per_second"),
    )


def snapshot_day_epochs(landings: DataFrame) -> DataFrame:
    """Each committed snapshot file's stamp date and its epoch seconds at UTC midnight."""
    files = committed_files(landings)
    day = F.to_date("stamp")
    return files.select("landing_id", day.alias("day"), date_to_epoch(day).alias("epoch"))


def json_field(lines: DataFrame, field: str = "name") -> DataFrame:
    """One top-level field of every distinct landed line as text.

    Copies of a line are identical, so they are dropped after the field is cut out: whole payloads stay put.
    """
    return lines.select("landing_id", "pos", json_field_text(F.col("payload"), field).alias("value")).distinct()


def country_codes_in_use(companies: DataFrame) -> DataFrame:
    """Each country code the companies carry, zero-padded, named, and how many companies use it."""
    agg = companies.groupBy("country_code").agg(F.max("country").alias("country"), F.count(F.lit(1)).alias("companies"))
    return agg.select("country_code", zero_pad_code(F.col("country_code")).alias("code3"), "country", "companies")


def snapshot_names(landings: DataFrame) -> DataFrame:
    """Canonical snapshot name and normalised extraction-time text of each committed file."""
    files = committed_files(landings)
    t = F.col("extracted_ts")
    return files.select(
        "landing_id", snapshot_file_name(F.col("entity"), t).alias("name"), iso_text(t).alias("extracted_text")
    )


# Equivalent SQL (DuckDB dialect) over the page log, used by the tests.
EXTRACTION_RUN_SUMMARY_SQL = """
    SELECT run_id, any_value(entity) AS entity, count(*) AS pages, sum(page_rows) AS records,
           min(requested_at) AS started_at, max(requested_at) AS ended_at,
           CASE WHEN arg_max(status, page_no) = 'empty' THEN 'complete' ELSE arg_max(status, page_no) END AS outcome,
           max(landing_id) AS landing_id,
           CASE WHEN epoch_us(max(requested_at)) > epoch_us(min(requested_at))
                THEN sum(page_rows) / ((epoch_us(max(requested_at)) - epoch_us(min(requested_at))) / 1000000.0) END
               AS records_per_second
    FROM fetch_log GROUP BY run_id
"""

RESUME_EXTRACT_SQL = """
    SELECT run_id, any_value(entity) AS entity, arg_max(cursor_in, page_no) AS resume_cursor,
           count(*) FILTER (WHERE status = 'ok') AS pages_done,
           coalesce(sum(page_rows) FILTER (WHERE status = 'ok'), 0) AS rows_done,
           arg_max(requested_at, page_no) AS failed_at
    FROM fetch_log GROUP BY run_id
    HAVING arg_max(status, page_no) IN ('http_error', 'decode_error')
"""

SNAPSHOT_DAY_EPOCH_SQL = f"""
    SELECT landing_id, CAST(stamp AS DATE) AS day,
           date_diff('day', DATE '1970-01-01', CAST(stamp AS DATE)) * 86400 AS epoch
    FROM ({CATALOG_SQL}) WHERE committed
"""

SNAPSHOT_NAME_SQL = f"""
    SELECT landing_id,
           'landing/' || entity || '_raw_' || strftime(CAST(extracted_at AS TIMESTAMP), '%Y-%m-%d_%H-%M-%S') || '.json' AS name,
           strftime(CAST(extracted_at AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%f') AS extracted_text
    FROM ({CATALOG_SQL}) c JOIN landings USING (landing_id, path, entity, record_count) WHERE committed
"""

"""History responses -> accepted/rejected responses -> typed raw history rows.

A response body is ``{"history": {"columns": [...], "data": [[...], ...]}}``. Each body is
parsed once, and its cells keep the text they have in the document. So a row can be decoded by
its own header, numbers convert exactly to the declared decimal and integer types or not at
all, and the type of every cell can be profiled, with built-in expressions in the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondmart.functions.documents import cell_text, exact_number, is_number, table_block
from bondmart.schema import FIELD_NAMES, HISTORY_FIELDS, NUMBER_FIELDS, RAW_COLUMNS, raw_type

ACCEPTED_COLUMNS = ["resp_id", "list_id", "pos", "secid", "load_date", "fetched_at"]


def judged_responses(responses: DataFrame) -> DataFrame:
    """``responses`` with the reason they are rejected for, or their ``history`` header and data.

    ``reason`` is ``transport``, ``http_status``, ``invalid_json`` or null when the response
    is usable; ``columns`` and ``data`` are null otherwise.
    """
    status = F.col("status")
    reason = (
        F.when(status.isNull(), F.lit("transport"))
        .when((status < 200) | (status > 299), F.lit("http_status"))
        .when(F.col("document").isNull(), F.lit("invalid_json"))
    )
    # Other bodies are left out here and not around the parsed document: Spark parses a body once for
    # all its uses only where none depends on a condition. It is a column of its own for the same reason.
    document = table_block(F.when(status.between(200, 299), F.col("body")), "history")
    return responses.withColumn("document", document).withColumns({
        "reason": reason,
        "columns": F.col("document.history.columns"),
        "data": F.col("document.history.data"),
    }).drop("document")


def response_filter(responses: DataFrame) -> DataFrame:
    """Every response classified: accepted, or rejected with a fixed reason."""
    return judged_responses(responses).select("resp_id", F.col("reason").isNull().alias("accepted"), "reason")


def history_entries(responses: DataFrame) -> DataFrame:
    """One row per element of ``history.data`` of accepted responses, with its size.

    Rejected responses have no elements. They leave after the explode, as a filter before it
    would parse every body once more.
    """
    entries = judged_responses(responses).select(
        *ACCEPTED_COLUMNS, "columns", F.posexplode_outer("data").alias("row_pos", "row")
    )
    return entries.where("row_pos IS NOT NULL").select(
        *ACCEPTED_COLUMNS,
        "columns",
        "row_pos",
        "row",
        F.size("row").alias("n_cells"),
        F.coalesce(F.size("columns"), F.lit(0)).alias("n_columns"),
    )


def _non_empty(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("row").isNotNull() & (F.col("n_cells") > 0))


def drop_empty_rows(responses: DataFrame) -> DataFrame:
    """Entries that are neither null nor ``[]`` (a row of nulls stays), any length."""
    return _non_empty(history_entries(responses)).select("resp_id", "row_pos", "n_cells")


def history_row_rejects(responses: DataFrame) -> DataFrame:
    """Non-empty entries whose length differs from their header's."""
    entries = _non_empty(history_entries(responses))
    return entries.where(F.col("n_cells") != F.col("n_columns")).select(
        "resp_id", "row_pos", "n_cells", "n_columns", "load_date", "secid"
    )


def decodable_entries(responses: DataFrame) -> DataFrame:
    """Non-empty entries whose length equals their header's: the ones that decode."""
    entries = _non_empty(history_entries(responses))
    return entries.where(F.col("n_cells") == F.col("n_columns"))


def cell(name: str) -> Column:
    """The entry's cell under header ``name`` (null when the header lacks it)."""
    return F.get(F.col("row"), F.array_position(F.col("columns"), F.lit(name)) - 1)


def decode_field(name: str, kind: str) -> Column:
    value = cell(name)
    if kind in ("count", "price"):
        return exact_number(value, raw_type(name).simpleString())
    return cell_text(value)


def unfit_number() -> Column:
    """Whether a numeric field of the entry holds a value that its type cannot hold exactly."""
    unfit = [cell(n).isNotNull() & exact_number(cell(n), raw_type(n).simpleString()).isNull() for n in NUMBER_FIELDS]
    return reduce(Column.__or__, unfit)


def attached_secid() -> Column:
    """The row's own ``SECID`` when the header has one (even if null), else the requested id."""
    return F.when(F.array_contains("columns", "SECID"), cell_text(cell("SECID"))).otherwise(
        F.col("secid")
    )


def unknown_fields() -> Column:
    """Map of every header name outside the declared 29 to its cell as text.

    A name repeated in the header keeps its first cell, as the declared
    fields do, so a repeated name cannot fail the job on a duplicate map key.
    """
    declared = F.array(*[F.lit(n) for n in FIELD_NAMES])
    pairs = F.zip_with(
        "columns", "row", lambda k, v: F.struct(k.alias("key"), cell_text(v).alias("value"))
    )

    def keep(entry: Column, index: Column) -> Column:
        first_of_name = F.array_position("columns", entry["key"]) == index + 1
        return ~F.array_contains(declared, entry["key"]) & first_of_name

    return F.map_from_entries(F.filter(pairs, keep))


def decode_entries(entries: DataFrame) -> DataFrame:
    """Typed raw history rows of decodable entries, each by its own header."""
    fields = [
        attached_secid().alias(n) if n == "SECID" else decode_field(n, k).alias(n)
        for n, k in HISTORY_FIELDS
    ]
    return entries.select(
        "resp_id",
        "row_pos",
        *fields,
        unknown_fields().alias("extra"),
        "load_date",
    )


def history_decode(responses: DataFrame) -> DataFrame:
    """Typed raw history rows of every decodable entry, each by its own header."""
    return decode_entries(decodable_entries(responses))


def judged_entries(responses: DataFrame) -> DataFrame:
    """Every rejected response and every non-empty entry of the others, in one pass.

    ``reason`` says why a response (``row_pos`` is null) or an entry was rejected: a row is
    not as long as its header (``row_length``), or a number has more digits than its field
    holds (``unfit_number``) and would be changed on landing. It is null for the other entries.
    """
    entries = judged_responses(responses).select(
        *ACCEPTED_COLUMNS, F.col("reason").alias("rejected"), "columns",
        F.posexplode_outer("data").alias("row_pos", "row"),
    )
    fits = F.size("row") == F.coalesce(F.size("columns"), F.lit(0))
    kept = (F.col("row_pos").isNull() & F.col("rejected").isNotNull()) | (F.size("row") > 0)
    # The numbers are tested first, as Spark converts each once only outside the later branches.
    unfit = unfit_number() & F.col("rejected").isNull() & fits
    reason = F.when(unfit, F.lit("unfit_number")).otherwise(F.coalesce("rejected", F.when(~fits, F.lit("row_length"))))
    return entries.where(kept).select(*ACCEPTED_COLUMNS, "columns", "row_pos", "row", reason.alias("reason"))


def secid_attach(responses: DataFrame) -> DataFrame:
    """Each decoded entry's requested id and the id it is stored under."""
    entries = decodable_entries(responses)
    return entries.select(
        "resp_id",
        "row_pos",
        F.col("secid").alias("requested"),
        attached_secid().alias("secid"),
    )


def history_union(responses: DataFrame) -> DataFrame:
    """All decoded rows of all accepted responses under the 29 fields, by name."""
    return history_decode(responses).select(*FIELD_NAMES, "load_date")


def to_raw_rows(decoded: DataFrame) -> DataFrame:
    return decoded.select(*RAW_COLUMNS)


def latest_attempts(responses: DataFrame) -> DataFrame:
    """``resp_id`` of each requested entry's (list_id, pos) last attempt (ties: the larger id).

    Only the narrow columns are aggregated; no body is shuffled to find the last attempt.
    """
    last = F.max(F.struct("fetched_at", "resp_id")).alias("last")
    return responses.groupBy("list_id", "pos").agg(last).select("list_id", "pos", "last.resp_id")


def decoded_rows() -> Column:
    """How many entries of a judged response decode: those as long as its header, if it has one."""
    sizes = F.transform("data", F.size)
    others = F.array_remove(sizes, F.nullif(F.size("columns"), F.lit(0)))
    return F.coalesce(F.size(sizes) - F.size(others), F.lit(0))


def request_outcomes(responses: DataFrame) -> DataFrame:
    """Per requested day, how each request finally ended: rows, no rows, or why rejected.

    Each response is judged where it is read, so that only its outcome is shuffled.
    """
    ended = F.coalesce("reason", F.when(decoded_rows() > 0, F.lit("rows")).otherwise(F.lit("no_rows")))
    judged = judged_responses(responses).select(
        "list_id", "pos", F.struct("fetched_at", "resp_id", "load_date", ended.alias("outcome")).alias("attempt")
    )
    return (
        judged.groupBy("list_id", "pos").agg(F.max("attempt").alias("last"))
        .groupBy("last.load_date", "last.outcome")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def refetch_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Every request that no response has settled, with its number of attempts and the reason.

    The last attempt counts (ties: the larger id). A request without any is ``not_requested``;
    one whose last attempt is rejected has the reason for that. An accepted response settles
    its request even if it holds no rows. No body is shuffled.
    """
    attempt = F.struct("fetched_at", "resp_id", "reason")
    last = judged_responses(responses).select("list_id", "pos", attempt.alias("attempt")).groupBy("list_id", "pos").agg(
        F.count("*").alias("attempts"), F.max("attempt").alias("last")
    )
    reason = F.when(F.col("attempts").isNull(), F.lit("not_requested")).otherwise(F.col("last.reason"))
    left = requests.join(last, ["list_id", "pos"], "left").withColumn("reason", reason).where("reason IS NOT NULL")
    return left.withColumn("attempts", F.coalesce("attempts", F.lit(0).cast("long"))).select(
        "list_id", "pos", "secid", "load_date", "url", "attempts", "reason"
    )


def cell_type_rank(value: Column) -> Column:
    """1 for a number without fraction or exponent, 2 for another, 3 for anything else; null for JSON null."""
    return (
        F.when(value.isNull(), F.lit(None).cast("int"))
        .when(~is_number(value), F.lit(3))
        .when(value.rlike("[.eE]"), F.lit(2))
        .otherwise(F.lit(1))
    )


def type_name(rank: Column) -> Column:
    return (
        F.when(rank == 1, F.lit("BIGINT"))
        .when(rank == 2, F.lit("DOUBLE"))
        .otherwise(F.lit("VARCHAR"))
    )


def typed_cells(responses: DataFrame) -> DataFrame:
    """(column, load_date, rank) for every cell of every decodable entry."""
    entries = decodable_entries(responses)
    pairs = F.zip_with(
        "columns", "row", lambda k, v: F.struct(k.alias("column"), cell_type_rank(v).alias("rank"))
    )
    return entries.select("load_date", F.explode(pairs).alias("c")).select(
        F.col("c.column").alias("column"), "load_date", F.col("c.rank").alias("rank")
    )


def schema_infer(responses: DataFrame) -> DataFrame:
    """Each header name's type over all values: BIGINT < DOUBLE < VARCHAR, nulls ignored."""
    return (
        typed_cells(responses)
        .groupBy("column")
        .agg(F.max("rank").alias("rank"))
        .select("column", type_name(F.col("rank")).alias("type"))
    )


def schema_drift_by_day(responses: DataFrame) -> DataFrame:
    """Fields whose inferred type differs between load dates, with each date's type."""
    per_day = (
        typed_cells(responses)
        .groupBy("column", "load_date")
        .agg(F.max("rank").alias("rank"))
        .select("column", "load_date", type_name(F.col("rank")).alias("type"))
    )
    drifting = (
        per_day.groupBy("column")
        .agg(F.count_distinct("type").alias("_types"))
        .where(F.col("_types") >= 2)
        .select("column")
    )
    return per_day.join(drifting, on="column", how="left_semi")

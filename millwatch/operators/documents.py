"""Snapshot and summary JSON documents used to populate the gauges.

A snapshot is an array of readings, and a summary is an object mapping devices to error metrics.
Input rows have `file_id`, `kind`, `written_at` and `content`. Files that are empty, partially
written or have an unexpected structure produce no data rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from millwatch.functions.json_values import (
    to_raw_text,
    json_type,
    deduplicate_entries,
    get_if_type,
    parse_document,
    parse_raw_values,
)
from millwatch.functions.literals import text
from millwatch.functions.times import MICROS
from millwatch.operators.frames import aggregate, derive, derive_once, explode_cases
from millwatch.operators.gauges import LIVE_METRICS, SUMMARY_METRICS
from millwatch.operators.ordering import ROW_INDEX_IN_PARTITION, add_preceding_aggregate
from millwatch.operators.summary import round_error_rate
from millwatch.schemas import (
    ERROR_METRIC_COLUMNS,
    SNAPSHOT_COLUMNS,
    Columns,
    from_wire,
    wire_struct,
)

_FILE_COLUMNS = ("file_id", "written_at")
_SKIPPED_FILE_STRUCT = """struct(file_id, written_at, kind, CASE
    WHEN kind NOT IN ('snapshot', 'summary') THEN 'unknown_kind'
    WHEN content = '' THEN 'empty' ELSE 'malformed' END AS reason)"""
_SKIPPED_IF_INVALID = f"if(is_whole, NULL, {_SKIPPED_FILE_STRUCT}) AS skipped"


def _parse_snapshots(files: DataFrame, columns: Columns) -> DataFrame:
    elements_expr = parse_document("content", f"array<{wire_struct(columns)}>")
    parsed = derive_once(files.where("kind = 'snapshot'"), elements=elements_expr)
    return derive(
        parsed, is_whole="forall(elements, element -> element IS NOT NULL) IS TRUE"
    )


def _parse_summaries(files: DataFrame, columns: Columns) -> DataFrame:
    entries_expr = parse_document("content", f"map<string, {wire_struct(columns)}>")
    parsed = derive_once(files.where("kind = 'summary'"), entries=entries_expr)
    return derive(
        parsed, is_whole="forall(map_values(entries), v -> v IS NOT NULL) IS TRUE"
    )


def _explode_summary_entries(files: DataFrame, columns: Columns) -> DataFrame:
    valid_files = _parse_summaries(files, columns).where("is_whole")
    return valid_files.selectExpr(
        *_FILE_COLUMNS, f"inline({deduplicate_entries('entries')}) AS (device, figures)"
    )


def snapshot_rows(files: DataFrame) -> DataFrame:
    """Return one typed row per snapshot element. Fields with a mismatched type are null."""
    valid_files = _parse_snapshots(
        files, {**SNAPSHOT_COLUMNS, "time_text": "variant"}
    ).where("is_whole")
    elements = valid_files.selectExpr(
        "file_id", "posexplode(elements) AS (place, element)"
    )
    field_exprs = from_wire("element", SNAPSHOT_COLUMNS)
    field_exprs["time_text"] = get_if_type(field_exprs["time_text"], "string")
    return derive(elements, position="place + 1", **field_exprs).drop(
        "place", "element"
    )


def summary_rows(files: DataFrame) -> DataFrame:
    """Return one typed row per device in each summary. Fields with a mismatched type are null."""
    entries = _explode_summary_entries(files, ERROR_METRIC_COLUMNS)
    return entries.selectExpr("file_id", "device", "written_at", "figures.*")


def _get_latest_values(
    updates: DataFrame,
    field_exprs: Mapping[str, str],
    order_by: str,
    group_keys: Sequence[str],
) -> DataFrame:
    """Return the latest numeric or boolean variant value for each device and metric."""
    latest_exprs = {
        metric: f"""double(max_by({field_expr},
            CASE WHEN {json_type(field_expr)} IN ('number', 'boolean') THEN struct({order_by}) END))"""
        for metric, field_expr in field_exprs.items()
    }
    keys = [*group_keys, "skipped", "device"]
    latest_by_device = aggregate(
        updates.where("device IS NOT NULL OR skipped IS NOT NULL"), keys, **latest_exprs
    )
    metrics = explode_cases(
        latest_by_device,
        keys,
        [{"metric": text(name), "value": name} for name in latest_exprs],
    )
    return metrics.where(
        f"value IS NOT NULL OR skipped IS NOT NULL AND metric = {text(min(latest_exprs))}"
    )


def _extract_snapshot_gauges(files: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    columns = dict.fromkeys(["device_id", *LIVE_METRICS], "variant")
    parsed = _parse_snapshots(files, columns).selectExpr(
        *_FILE_COLUMNS,
        *group_keys,
        _SKIPPED_IF_INVALID,
        "if(is_whole, elements, NULL) AS elements",
        "content",
    )
    has_integer_ids = "forall(elements.DeviceId, id -> id IS NULL OR schema_of_variant(id) = 'BIGINT')"
    raw_ids_expr = (
        f"{parse_raw_values('content', 'array<struct<DeviceId: string>>')}.DeviceId"
    )
    labels_expr = f"""if({has_integer_ids}, cast(elements.DeviceId AS array<string>), zip_with(
        elements.DeviceId, {raw_ids_expr}, (id, spelled) -> {to_raw_text("id", "spelled")}))"""
    labelled = derive_once(parsed, device=labels_expr).selectExpr(
        *_FILE_COLUMNS,
        *group_keys,
        "skipped",
        "posexplode_outer(arrays_zip(device, elements)) AS (place, pair)",
    )
    updates = derive(labelled, device="pair.device", element="pair.elements")
    field_exprs = from_wire("element", LIVE_METRICS)
    return _get_latest_values(
        updates, field_exprs, "written_at, file_id, place", group_keys
    )


def _extract_summary_gauges(files: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    entries_expr = f"inline_outer(if(is_whole, {deduplicate_entries('entries')}, NULL)) AS (device, figures)"
    parsed = _parse_summaries(files, dict.fromkeys(ERROR_METRIC_COLUMNS, "variant"))
    updates = parsed.selectExpr(
        *_FILE_COLUMNS, *group_keys, _SKIPPED_IF_INVALID, entries_expr
    )
    field_exprs = {
        metric: f"figures.{column}" for metric, column in SUMMARY_METRICS.items()
    }
    return _get_latest_values(updates, field_exprs, "written_at, file_id", group_keys)


def load_documents(files: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Load gauge values from the files in write order, grouped by `group_keys`.

    Each output row holds either a gauge (`metric`, `device`, `value`) or a `skipped` file with
    its reason. Only numbers and booleans set a gauge, and the last write wins regardless of
    event time.
    """
    unknown_files = files.where("kind NOT IN ('snapshot', 'summary')")
    gauges = _extract_snapshot_gauges(files, group_keys).unionByName(
        _extract_summary_gauges(files, group_keys)
    )
    return gauges.unionByName(
        unknown_files.selectExpr(*group_keys, f"{_SKIPPED_FILE_STRUCT} AS skipped"),
        True,
    )


def compute_gauge_changes(versions: DataFrame, refresh_seconds: int) -> DataFrame:
    """Return the gauge changes from loading the latest snapshot and summary at each refresh.

    Refreshes occur at multiples of `refresh_seconds`. A version overwritten before the next
    refresh is never loaded, and reloading a version is idempotent.
    """
    micros_expr = "unix_micros(written_at)"
    refresh_expr = f"timestamp_micros({micros_expr} + pmod(-{micros_expr}, {refresh_seconds * MICROS}L)) AS refreshed_at"
    latest_expr = (
        "max_by(struct(file_id, written_at, content), struct(written_at, file_id))"
    )
    latest_files = aggregate(versions, ["kind", refresh_expr], file=latest_expr).select(
        "kind", "refreshed_at", "file.*"
    )
    gauges = (
        load_documents(latest_files, ["refreshed_at"])
        .where("skipped IS NULL")
        .drop("skipped")
    )
    with_previous = add_preceding_aggregate(
        gauges, ["metric", "device"], ["refreshed_at"], "last", "value"
    )
    return with_previous.where("NOT value <=> earlier").selectExpr(
        "refreshed_at", "metric", "device", "value", "earlier AS previous_value"
    )


def render_summary_lines(hour_summary: DataFrame, num_documents: int = 1) -> DataFrame:
    """Render an hourly summary as JSON objects keyed by device, with one `line` per entry.

    The output has `num_documents` partitions, so each document is written as one file.
    """
    entry_json_expr = (
        f"to_json(map(string(device_id), struct({', '.join(ERROR_METRIC_COLUMNS)})))"
    )
    entries = derive(round_error_rate(hour_summary), member=entry_json_expr).selectExpr(
        f"int(pmod(xxhash64(device_id), {num_documents})) AS document",
        "device_id",
        "substr(member, 2, length(member) - 2) AS entry",
    )
    with_footers = entries.unionByName(
        entries.select("document").distinct(), allowMissingColumns=True
    )
    ordered = with_footers.repartitionById(
        num_documents, "document"
    ).sortWithinPartitions(with_footers["device_id"].asc_nulls_last())
    line_expr = f"nvl(concat(if({ROW_INDEX_IN_PARTITION} = 0, '{{', ','), entry), '}}')"
    return ordered.selectExpr(f"{line_expr} AS line")

"""Repair readings classified as CHECK only because of their timestamp format."""

from pyspark.sql import DataFrame

from millwatch.functions.literals import is_one_of
from millwatch.operators.classify import reclassify_leniently
from millwatch.operators.frames import aggregate, rebalance_partitions
from millwatch.rules import STANDARD_RULES, QualityRules
from millwatch.schemas import HOUR_PARTITION_COLUMNS
from millwatch.storage.journal import Journal
from millwatch.storage.merging import StagingArea
from millwatch.storage.status import STATUS_COLUMNS
from millwatch.storage.warehouse import Warehouse


def repair_check_rows(
    warehouse: Warehouse, rules: QualityRules = STANDARD_RULES, all_loads: bool = False
) -> DataFrame:
    """Move repairable readings to the correct status and hour partition, and return them as stored.

    Only undated CHECK rows loaded since the last repair are read. Set `all_loads` to rescan those
    of every load after a fleet change. Results are staged before any table is modified, so the
    next run can complete an interrupted one.
    """
    status = warehouse.status
    repair_journal = Journal(warehouse.spark, f"{status.path}/_repair_runs")
    plan = {"stop": 0, "finished": True} | repair_journal.last()
    if plan["finished"]:
        load_range = {
            "start": 0 if all_loads else plan["stop"],
            "stop": len(status.journal),
        }
        plan = {
            "load": f"repair-{len(repair_journal)}",
            **load_range,
            "finished": False,
        }
        repair_journal.append(plan)
    load_id = plan["load"]
    entries = status.journal.read(plan["start"])[: plan["stop"] - plan["start"]]
    reclassified = StagingArea(warehouse.spark, status.path, STATUS_COLUMNS).hold(
        load_id,
        lambda: reclassify_leniently(
            status.read_loads(entries, undated_only=True), rules
        ),
    )
    load_counts = aggregate(
        reclassified, ["load"], moved="count(ts)", staying="count_if(ts IS NULL)"
    )
    if changed_loads := load_counts.where("moved > 0").collect():
        status.append(
            rebalance_partitions(
                reclassified.where("ts IS NOT NULL"),
                ["status", *HOUR_PARTITION_COLUMNS],
            ),
            load_id,
        )
        in_changed_loads = is_one_of("load", (row.load for row in changed_loads))
        status.replace_undated(
            reclassified.where(f"ts IS NULL AND {in_changed_loads}"),
            emptied_loads=[row.load for row in changed_loads if not row.staying],
        )
    repair_journal.append(plan | {"finished": True})
    new_entries = status.journal.read(plan["stop"])
    return status.read_loads(entry for entry in new_entries if entry["load"] == load_id)

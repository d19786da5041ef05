import math
from collections import Counter

import pytest

from millwatch.plans.liveness import backlog_catch_up
from tests.helpers import assert_matches_sql, read_capture_records, rows


def test_consumer_groups_receive_backlog_in_bounded_ordered_batches(spark, any_capture):
    deliveries_df = backlog_catch_up(spark, any_capture)
    expected_sql = """SELECT consumer_group, topic_partition, topic_offset, msg_key, msg_value
        FROM sensor_messages JOIN consumer_offsets USING (topic_partition)
        WHERE topic_offset >= next_offset"""
    assert_matches_sql(deliveries_df, any_capture, expected_sql)

    delivered = sorted(rows(deliveries_df.drop("msg_key", "msg_value")))
    assert delivered == sorted(delivered, key=lambda row: (*row[:2], row[3]))
    batch_sizes = Counter((group, batch) for group, _, _, batch in delivered)
    max_batch_size = max(
        100, math.ceil(len(read_capture_records(any_capture, "sensor_messages")) / 4)
    )
    assert max(batch_sizes.values()) <= max_batch_size
    assert all(
        batch == 1 or (group, batch - 1) in batch_sizes for group, batch in batch_sizes
    )

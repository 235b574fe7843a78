"""Tables rebuilt from published envelopes hold every character of the last versions."""

import json
import os
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from changelake.plans import replica
from changelake.plans.sources import SOURCE_TABLES


def as_text(value):
    return None if value is None else str(value)


def event_time(text):
    try:
        moment = datetime.fromisoformat(text.strip().replace("+00", "+00:00"))
    except (AttributeError, ValueError):
        return None
    return moment.replace(tzinfo=moment.tzinfo or timezone.utc)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_replica_equals_the_last_versions(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    found = replica.replica_from_change_events(spark, folder).collect()
    got = {(r.source_table, r.row_key): r for r in found}
    assert len(got) == len(found)
    for source in SOURCE_TABLES:
        versions = defaultdict(list)
        for row in spark.read.parquet(f"{folder}/{source.stored_as}.parquet").collect():
            versions[as_text(row[source.key])].append({k: as_text(v) for k, v in row.asDict().items()})
        for key, images in versions.items():
            row = got.pop((source.name, key))
            times = [event_time(image["event_timestamp"]) for image in images]
            last = None if None in times else max(times)
            assert row.versions == len(images)
            assert row.last_event_time == (last and last.astimezone().replace(tzinfo=None))
            assert row.row_image in [image for image, at in zip(images, times) if at == last]
    assert not got


def test_envelopes_keep_odd_characters(spark, tmp_path):
    text = ' "quoted"\\ \n\r\t  é\u0000 {a:1} '
    folder = str(tmp_path / "tables")
    for source in SOURCE_TABLES:
        columns = [c.split() for c in replica.TABLES[source.name].split(", ")]
        values = [{"BIGINT": (1 << 62) + 1, "INT": None}.get(kind, text if name != source.key else "u 1")
                  for name, kind in columns]
        rows = spark.createDataFrame([tuple(values)], ", ".join(map(" ".join, columns)))
        rows.write.parquet(f"{folder}/{source.stored_as}.parquet")
    topics, target = str(tmp_path / "topics"), str(tmp_path / "replica")
    replica.publish_changes(spark, folder, topics)
    assert len([name for name in os.listdir(topics) if name.startswith("topic=")]) == 4
    for line in spark.read.text(topics).collect():
        envelope = json.loads(line.value)
        assert list(envelope) == ["before", "after", "source", "op", "ts_ms", "transaction"]
        assert {"db", "schema", "table", "lsn"} <= set(envelope["source"])
    for row in replica.rebuild_tables(spark, topics, target).collect():
        assert {v for k, v in row.row_image.items() if k not in ("id", "user_id", "level")} == {text}

"""Import tests using synthetic logs and archives, some of them deliberately corrupted."""

import io
import tarfile
from datetime import datetime

from slowfleet.jobs.archive_import import UNREADABLE_ARCHIVES, load_archive_folder
from slowfleet.plans.schemas import index_inventory
from slowfleet.sinks.store import read_table
from tests.support import collect_sorted_rows

DDL = "CREATE TABLE `a``b` (\r\n  `id` int COMMENT 'key: NULL',\n  PRIMARY KEY (`id`)\n) COMMENT='\n3 rows in set\n'"
SCHEMA_DUMP = f"""--------------
SHOW CREATE TABLE `my.shop`.`a``b`
--------------

*************************** 1. row ***************************
       Table: a`b
Create Table: {DDL}
1 row in set (0.00 sec)

--------------
SHOW INDEX FROM orders
--------------

*************************** 1. row ***************************
Table: orders
1 row in set (0.00 sec)

--------------
show create table recent
--------------

*************************** 1. row ***************************
                View: recent
         Create View: CREATE ALGORITHM=MERGE VIEW `recent` AS select 1
character_set_client: utf8
1 row in set (0.00 sec)

Bye
"""
COSTS_DUMP = """--------------
select * from engine_cost
--------------

Empty set (0.00 sec)

--------------
select * from server_cost
--------------

*************************** 1. row ***************************
 cost_name: row_evaluate_cost
cost_value: NULL
*************************** 2. row ***************************
 cost_name: größe
   comment: two: lines
why: none

cost_value:\x20
2 rows in set (0.01 sec)
"""


def write_tarball(path, members: dict) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with tarfile.open(path, "w:gz") as archive:
        for name, text in members.items():
            member = tarfile.TarInfo(name)
            member.size = len(text.encode())
            archive.addfile(member, io.BytesIO(text.encode()))


def test_loads_archives_into_fleet_tables_and_reports_corrupt_archives(spark, tmp_path):
    members = {
        "opt/run/schema_info.txt": SCHEMA_DUMP,
        "costs.txt": COSTS_DUMP,
        "old_costs.txt": COSTS_DUMP,
    }
    write_tarball(tmp_path / "in/collection_id=1/20240310023000_run.tar.gz", members)
    write_tarball(tmp_path / "in/collection_id=1/20240101000000.tar.gz", members)
    write_tarball(
        truncated_path := tmp_path / "in/collection_id=2/20240310023000.tar.gz", members
    )
    truncated_path.write_bytes(truncated_path.read_bytes()[:-30])
    write_tarball(
        tmp_path / "in/collection_id=3/20240310023000.tar.gz",
        {"costs.txt": COSTS_DUMP.partition("why")[0]},
    )

    archive_key = (1, datetime(2024, 3, 10, 2, 30))
    fields_with_comment = (
        ("cost_name", "größe"),
        ("comment", "two: lines\nwhy: none\n"),
        ("cost_value", ""),
    )
    assert collect_sorted_rows(
        load_archive_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    ) == [
        (*archive_key, "costs", None, "server_cost", None, fields_with_comment),
        (
            *archive_key,
            "costs",
            None,
            "server_cost",
            None,
            (("cost_name", "row_evaluate_cost"), ("cost_value", None)),
        ),
        (
            *archive_key,
            "schema",
            None,
            "recent",
            "CREATE ALGORITHM=MERGE VIEW `recent` AS select 1",
            None,
        ),
        (*archive_key, "schema", "my.shop", "a`b", DDL, None),
    ]
    assert collect_sorted_rows(
        read_table(spark, f"{tmp_path}/out", UNREADABLE_ARCHIVES), "collection_id"
    ) == [(2,), (3,)]
    assert collect_sorted_rows(
        index_inventory(spark, f"{tmp_path}/out"), "table_name", "index_name"
    ) == [("a`b", "PRIMARY")]

"""A small synthetic fleet dataset that is as dirty as the table schemas allow; malformed text is deliberate.

Values are drawn from small sets, so ties, duplicates, cycles and overlaps are common. Logs are split into
chunks at arbitrary character offsets, and the last collection is not registered.
"""

import random

from slowfleet.operators.counters import STATEMENT_TYPES, STATUS_COUNTERS
from slowfleet.operators.settings import KNOWN_SETTINGS
from tests.support import START_TIME, at, make_log_record, compute_query_id

COLLECTIONS = range(1, 22)
VERSIONS = [
    "5.6.51",
    "5.7.38-log",
    "5.7.38",
    "8.0.29",
    "8.0.30",
    "10.5.16-MariaDB",
    "10.6.8-mariadb",
    "5.5.62",
    "8",
]
DATABASES = ["shop", "shop", "Shop", "crm-eu"]
TABLES = ["orders", "Orders", "items", "größe x", "users", "v1", "v2"]
SETTING_VALUES = (
    ["1"] * 8
    + ["0"] * 4
    + ["ON", "", " 20 ", "0.5", "NULL", 'a,"b" ', "line\r\nbreak", "9" * 20, "é"]
)
STATEMENTS = [
    "SELECT * FROM {a} WHERE id = {n}",
    "select *  from {a}\nwhere id = {n};",
    "SELECT a, b, c, d, e, f, g FROM {a} WHERE name LIKE '{pattern}' ORDER BY a",
    "/* it's from cache */ SELECT x FROM {a} JOIN shop.{b} USING (id) GROUP BY x # like 'no'",
    "UPDATE {a} SET note = 'from nowhere' WHERE id IN ({n}, 2)",
    "INSERT INTO {a} SELECT * FROM {b}",
    'DELETE FROM {a} WHERE note like"{pattern}"',
    "COMMIT",
    "-- only a comment",
    "SELECT 'unclosed",
    "",
]
LOG_LINES = [
    "# Time: 2024-03-10T02:30:00.000000Z\n",
    "/bin/mysqld, Version: 8.0.29. started with:\nTcp port: 3306\nTime   Id Command  Argument\n",
    "# User@Host: cut[cut] @ short\n",
    "# User@Host: app[a/bin/mysqld, Version: 8.0.29. started with:\n",
    "# User@Host:no space\n",
    "use stray;\n",
    "\n",
]


def awkward_fleet(seed: int = 5) -> dict[str, list]:
    rng = random.Random(seed)
    events = _generate_events(rng)
    tables = {
        "server_variables": [
            row
            for collection_id in COLLECTIONS[1:]
            for row in _generate_settings(rng, collection_id)
        ],
        "status_counters": [
            (
                collection_id,
                rng.choice([name, f" {name.upper()}"]),
                rng.choice(["0", "8", " 125 ", "1000", "2.5", "-1", None]),
            )
            for collection_id in COLLECTIONS[:-3]
            for name in [
                *STATUS_COUNTERS,
                "uptime",
                *(f"com_{statement_type}" for statement_type in STATEMENT_TYPES),
            ]
        ],
        "statement_counters": [
            (
                collection_id,
                f"statement/sql/{statement_type}",
                rng.choice([0, 5, 900, None]),
            )
            for collection_id in COLLECTIONS[::2]
            for statement_type in STATEMENT_TYPES
        ],
        "log_files": [
            (
                collection_id,
                attempt,
                rng.choice(["/log/slow.log", None]),
                rng.choice([None, 0, 2**30, 2**30 + 1, 2**31 - 1]),
            )
            for collection_id in COLLECTIONS[2:]
            for attempt in (1, 2)
        ],
        "slow_events": events,
        "slow_log_chunks": [
            row
            for collection_id in COLLECTIONS[::3]
            for row in _generate_log_chunks(rng, collection_id)
        ],
        "script_lines": [
            (rng.choice([1, 2, 21]), _generate_script_line(rng)) for _ in range(60)
        ],
        "table_definitions": [
            (collection_id, db, name, _generate_table_ddl(rng, name))
            for collection_id in COLLECTIONS
            for db in sorted(set(DATABASES))
            for name in rng.sample(TABLES, 6)
        ],
        "plan_files": _generate_plan_files(rng, events),
        "cost_rows": [_generate_cost_row(rng) for _ in range(150)],
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
    runs = [
        (
            collection_id,
            rng.choice("aaaaabbcdefghi"),
            at(rng.choice([0, 0, 0.5, 100, 7200])),
            rng.choice([None, "Y", "y"]),
        )
        for collection_id in COLLECTIONS[:-1]
    ]
    return {**tables, "collection_runs": runs}


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.04 else value


def _random_table_name(rng: random.Random) -> str:
    return f"`{rng.choice(TABLES)}`"


def _generate_settings(rng: random.Random, collection_id: int) -> list[tuple]:
    version = VERSIONS[collection_id % len(VERSIONS)]
    flags = ",".join(
        rng.choices(["a=on", "A = off", "b=on", "b=maybe", "=on", "c", "d=on=off"], k=4)
    )
    values = {
        name: rng.choice(SETTING_VALUES)
        for name in [*KNOWN_SETTINGS, "unknown_setting"]
    }
    values |= {
        "version": version,
        "innodb_version": version.partition("-")[0],
        "optimizer_switch": flags,
    }
    if collection_id % 4 == 0:
        values |= dict.fromkeys(rng.sample(sorted(values), 5))
    rows = [
        (collection_id, rng.choice([name, f" {name.upper()} "]), value, START_TIME)
        for name, value in values.items()
    ]
    return rows + [
        (
            collection_id,
            "tmp_table_size",
            rng.choice(SETTING_VALUES),
            at(rng.choice([-1, 0, 1])),
        )
    ]


def _generate_events(rng: random.Random) -> list[dict]:
    events = []
    while len(events) < 900:
        collection_id = rng.choice([3, 3, 3, 3, 3, *COLLECTIONS[2:14], COLLECTIONS[-1]])
        template = rng.choice(STATEMENTS)
        table_names = {"a": _random_table_name(rng), "b": _random_table_name(rng)}
        thread_id = rng.choice([1, 2, 3, None])
        offset_seconds = rng.choice([0, 60, 121, 300, 86400])
        for _ in range(rng.choice([1, 1, 2, 7, 12])):
            offset_seconds += rng.choice([0, 0, 1, 5, 6])
            pattern = rng.choice(["%a%", "a_b", "", "12", "2024-01-01%"])
            fields = {
                "ts": at(offset_seconds),
                "db": rng.choice([*DATABASES, None]),
                "user_name": rng.choice(["app", "App"]),
                "client_host": rng.choice(["web", None]),
                "query_time_us": rng.choice(
                    [
                        -1,
                        0,
                        9,
                        100_000,
                        *[1_000_000] * 6,
                        2_000_000,
                        6_000_000,
                        90_000_000,
                    ]
                ),
                "lock_time_us": rng.choice([0, 99_999, 100_000, 3_000_001]),
                "rows_sent": rng.choice([0, 0, 7]),
                "rows_examined": rng.randrange(2000),
                "sql_text": template.format(
                    n=rng.randrange(99), pattern=pattern, **table_names
                ),
            }
            events.append(
                {name: _maybe_null(rng, value) for name, value in fields.items()}
                | {
                    "collection_id": collection_id,
                    "thread_id": thread_id,
                    "parse_error": rng.choice([None] * 30 + [""]),
                }
                | {
                    "shipped_at": at(
                        offset_seconds + rng.choice([1, 3600, 3601, 200_000])
                    )
                }
            )
    event_ids = rng.sample(range(5000), len(events))
    return [
        {**fields, "event_id": event_id} for fields, event_id in zip(events, event_ids)
    ]


def _generate_log_chunks(rng: random.Random, collection_id: int) -> list[tuple]:
    statements = [
        "SELECT * FROM t1;",
        "UPDATE a.b SET c = 'x\nuse y;\nz';",
        " SELECT\n 2 ;\t",
        "SELECT cut",
        "x # User@Host: y;",
    ]
    records = [
        make_log_record(
            rng.choice(statements),
            rng.choice(["0.000001", "2", "3.25", "?.??"]),
            rng.choice([None] * 4 + ["a", "`b-c`"]),
        )
        for _ in range(20)
    ]
    chunks = records + rng.choices(LOG_LINES, k=8)
    rng.shuffle(chunks)
    log = "".join(chunks)[rng.choice([0, 0, 11, 48]) :]
    if collection_id % 2:
        split_offsets = sorted(rng.choices(range(len(log)), k=rng.choice([4, 150])))
        chunks = [
            log[start:end]
            for start, end in zip([0, *split_offsets], [*split_offsets, None])
        ]
    return [
        (collection_id, index * 3, at(rng.randrange(9)), text)
        for index, text in enumerate(chunks)
    ]


def _generate_script_line(rng: random.Random) -> str | None:
    templates = [
        "SHOW CREATE TABLE {}\\G",
        "show create table {}",
        "-- SHOW CREATE TABLE {0}\\G SHOW CREATE TABLE {0}\\G",
    ]
    templates += ["SHOW CREATE TABLE", "", "SHOW INDEX FROM {}\\G"]
    return _maybe_null(rng, rng.choice(templates).format(_random_table_name(rng)))


def _generate_table_ddl(rng: random.Random, name: str) -> str | None:
    if name.startswith("v"):
        source = rng.choice([_random_table_name(rng), "`v1`", "`v2`", "`Shop`.`v1`"])
        return _maybe_null(
            rng,
            f"CREATE ALGORITHM=MERGE VIEW `{name}` AS select 'from x' from {source} join {_random_table_name(rng)}",
        )
    indexes = [
        f"  {rng.choice(['', '', '', 'UNIQUE ', 'FULLTEXT '])}KEY `{rng.choice(['k1', 'k2', 'K3', 'k4'])}` "
        + rng.choice(
            [
                "(`a`)",
                "(`a`) COMMENT 'x)'",
                "(`a`, `b`)",
                "(`a`(32))",
                "(`id`)",
                "((lower(`a`)),`b`)",
                "(`a`",
            ]
        )
        for _ in range(rng.randrange(5))
    ]
    parent = rng.choice(["", "`shop`."]) + _random_table_name(rng)
    action = rng.choice(
        [" ON DELETE CASCADE", " ON DELETE CASCADE", " ON UPDATE CASCADE"]
    )
    lines = ["  `id` int", "  `a` char(9)", "  PRIMARY KEY (`id`)", *indexes]
    lines.append(
        f"  CONSTRAINT `fk` FOREIGN KEY (`a`) REFERENCES {parent} (`id`){action}"
    )
    options = f"AUTO_INCREMENT={rng.choice([5, 1234567890])}" + rng.choice(
        ["", " COMMENT='ask ann@corp.example'"]
    )
    return _maybe_null(
        rng,
        f"CREATE TABLE `{name}` (\n"
        + ",\n".join(lines)
        + f"\n) ENGINE=InnoDB {options}",
    )


def _generate_plan_files(rng: random.Random, events: list[dict]) -> list[tuple]:
    query_files = sorted(
        {
            (event["collection_id"], compute_query_id(event["sql_text"] or "") + ".txt")
            for event in events
        }
    )
    edge_case_names = [
        "notes.txt",
        "A.TXT",
        "B.txt.bak",
        "a,b.txt",
        "../Up.txt",
        "_Hidden 50%+.txt",
        "Ü:1.txt",
    ]
    files = rng.sample(query_files, len(query_files) * 3 // 4) + [
        (collection_id, name)
        for collection_id in (3, 5, 19)
        for name in edge_case_names
    ]
    return [(*file, _maybe_null(rng, _generate_plan_text(rng))) for file in files]


def _generate_plan_text(rng: random.Random) -> str:
    value = rng.choice(
        [
            "7",
            "bob",
            "bobby",
            "%bob%",
            "a",
            "O''Neb",
            "1.5",
            "2024-01-01 10:00:00",
            "float",
        ]
    )
    lines = [
        *[f'  "table_name": "{rng.choice([*TABLES, "<derived2>", ""])}",'] * 3,
        *[f'  "access_type":"{rng.choice(["ALL", "ALL", "ref"])}", '] * 3,
        f'  "key": "{rng.choice(["k1", "PRIMARY"])}"',
        *[
            f'  "{rng.choice(["rows", "rows_examined_per_scan"])}": {rng.choice([0, 170, 170, "1" * 19])},'
        ]
        * 2,
        '  "table_name": 5',
        f'  "attached_condition": "(n = \'{value}\')",',
        f'  "attached": "t.n = \\"{value}\\""',
        f'Message: where a = "{value}" and b = bob@corp.example or 0xDEADBEEF',
        "",
    ]
    return rng.choice(["\n", "\n", "\r\n"]).join(rng.choices(lines, k=rng.randrange(9)))


def _generate_cost_row(rng: random.Random) -> tuple:
    fields = [
        {"field_name": name, "field_value": rng.choice(["0", "2", "0.5", " 1", None])}
        for name in [
            "cost_name",
            "cost_value",
            *rng.choices(["default_value", "cost_value", None], k=2),
        ]
    ]
    table = rng.choice(["engine_cost", "server_cost", "table_stats"])
    family = rng.choice(["mysql", "mysql", "mariadb", "unsupported"])
    return (
        rng.choice(COLLECTIONS[3:]),
        family,
        table,
        rng.choice([fields, fields, fields, [], None]),
    )

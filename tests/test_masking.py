import random
from slowfleet.jobs.plan_sharing import sanitize_plan_files, sanitize_plan_folder
from slowfleet.operators.masking import audit_leaks, sanitize_plans
from slowfleet.plans.execution_plans import scan_plan_files
from tests import brute_force
from tests.support import (
    evaluate,
    create_df,
    read_published_files,
    collect_sorted_rows,
    write_exports,
)

LITERALS_BY_CODE = {
    "date": ["2022-07-20", "2022-07-20 08:09:04", "9999-99-99%"],
    "intfloat": ["42", "7"],
    "float": ["3.14", "1,000", "10.0.0.1", "."],
    "alpha": ["bob", "-5", "1e3", "42\r", "٤٢"],
    "alpha%": ["123%", "2022-07%"],
    "%alpha%": ["%bob%", "%"],
    "_alpha_": ["_"],
    "%alpha-perc-unders_": ["%a_b%c_"],
}
VALUES_BY_LINE = {
    "name = 'bob' and id = 42": ["bob"],
    "a = 'O''Brien' or a = 'O\\'Brien' or a = ''": ["O''Brien", "O\\'Brien"],
    '"table_name": "orders"': [],
    '"attached_condition": "t.name = "bob"",': ["bob"],
    '"attached_condition": "t.name = \\"bob\\""': ["bob"],
    '"attached": "t.ts > "2022-07-20 08:09:04""\r': ["2022-07-20 08:09:04"],
    'Message: where a = "x" and b = "y" or "odd': ["x", "y"],
}
MASKING_CASES = {
    "n = 'bobby' or n like '%bob%' or n = 'bob'": "n = 'alpha' or n like '%alpha%' or n = 'alpha'",
    "bob <= n <= bob\r\n": "alpha <= n <= alpha\r\n",
    "g = 'a'": "g = 'alpha'",
    "p = '1.5' rows 125": "p = 'float' rows 125",
    "k = '7' cost 170": "k = 'intfloat' cost 1intfloat0",
    "": "",
}
FRAGMENTS = [
    *"''\"\"\\:, \rab%1😀",
    "attached",
    "Message:",
    '"attached": "',
    "abababababababab",
]


def mask_plan_texts(spark, texts_by_collection):
    files = [
        (collection_id, f"{file_index:05}.txt", text)
        for collection_id, texts in enumerate(texts_by_collection)
        for file_index, text in enumerate(texts)
    ]
    return [
        row[2]
        for row in collect_sorted_rows(
            sanitize_plans(create_df(spark, "plan_files", files + files[:3]))
        )
    ]


def test_masking_matches_known_cases_and_is_scoped_to_collection(spark, any_group_size):
    assert mask_plan_texts(spark, [list(MASKING_CASES), ["bob 170"]]) == [
        *MASKING_CASES.values(),
        "bob 170",
    ]


def test_masking_matches_brute_force_replacement(spark, any_group_size):
    rng = random.Random(3)
    collections = [
        [
            "".join(rng.choices([*FRAGMENTS, "\n"], k=rng.randrange(60)))
            for _ in range(rng.choice([1, 3, 40]))
        ]
        for _ in range(25)
    ]
    assert mask_plan_texts(spark, collections) == [
        text for texts in collections for text in brute_force.mask_plans(texts)
    ]


def test_masks_every_occurrence_of_very_long_literal(spark, any_group_size):
    literal = " ".join(f"it''s{i}" for i in range(30_000))
    assert mask_plan_texts(spark, [[f"x = '{literal}'", f"bare {literal} end"]]) == [
        "x = 'alpha'",
        "bare alpha end",
    ]


def test_plan_folder_matches_table_input_and_preserves_file_names(spark, tmp_path):
    partition_dir = tmp_path / "Raw 1" / "plan_files" / "collection_id=7"
    partition_dir.mkdir(parents=True)
    unquoted_literal_files = dict.fromkeys(
        [".B2.txt", "50%A.txt", "C:1.txt", "L" * 210 + ".txt", "slow,late+.txt"], "bob"
    )
    files = {
        "_A1.txt": "n = 'bob'\r\n",
        **unquoted_literal_files,
        "E.txt": "",
        "notes.txt": "'n'",
        "B.TXT": "'n'",
    }
    for name, text in files.items():
        (partition_dir / name).write_bytes(text.encode())
    export_dir = write_exports(
        tmp_path / "table", plan_files=[(7, *file) for file in files.items()]
    )
    lines = collect_sorted_rows(scan_plan_files(spark, tmp_path / "Raw 1"))
    assert (
        lines == collect_sorted_rows(scan_plan_files(spark, export_dir))
        and (7, "_A1.txt", 1, "n = 'bob'\r") in lines
    )

    sanitize_plan_folder(spark, partition_dir.parent, tmp_path / "shared 50%")
    expected_files = {
        "_A1.txt": "n = 'alpha'\r\n",
        **dict.fromkeys(unquoted_literal_files, "alpha"),
        "E.txt": "",
    }
    assert read_published_files(tmp_path / "shared 50%") == {
        f"collection_id=7/plans/{name}": expected_files[name] for name in expected_files
    }


def test_rerun_removes_newly_masked_value_from_published_files(spark, tmp_path):
    initial_files = [
        (1, "A1.txt", "to bob"),
        (1, "Withdrawn.txt", "bob"),
        (2, "A1.txt", "other"),
    ]
    for run_index, files in enumerate(
        [initial_files, [(1, "A1.txt", "to bob"), (1, "B1.txt", "'bob'")]]
    ):
        sanitize_plan_files(
            spark,
            write_exports(tmp_path / str(run_index), plan_files=files),
            tmp_path / "out",
        )
    assert read_published_files(tmp_path / "out") == {
        "collection_id=1/plans/A1.txt": "to alpha",
        "collection_id=1/plans/B1.txt": "'alpha'",
        "collection_id=2/plans/A1.txt": "other",
    }


def test_audit_detects_leaks_missed_by_masking(spark):
    # The email addresses and card number are synthetic.
    text = "a = 'ann@corp.example'\nb = 'two\nlines bob@corp.example'\ncard = 4000123412341234"
    masked_df = sanitize_plans(create_df(spark, "plan_files", [(1, "A.txt", text)]))
    leaks_df = audit_leaks(masked_df, create_df(spark, "table_definitions", []))
    assert collect_sorted_rows(leaks_df, "kind", "line_count", "first_line_no") == [
        ("email", 1, 3),
        ("long_number", 1, 4),
    ]


def test_masks_non_utf8_plan(spark, tmp_path):
    (tmp_path / "collection_id=1").mkdir()
    (tmp_path / "collection_id=1" / "A.txt").write_bytes(
        "n = 'größe' or größe".encode("latin-1")
    )
    assert collect_sorted_rows(sanitize_plan_folder(spark, tmp_path)) == [
        (1, "A.txt", "n = 'alpha' or alpha")
    ]

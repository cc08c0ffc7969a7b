"""All conversations in these tests are synthetic."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slowfleet.llm.chat import audit_conversations, format_conversations, text_parts
from slowfleet.llm.chat_template import (
    ConversationFlattener,
    Image,
    Text,
    TokenCosts,
    parse_turns,
)
from tests.llm.corpus import documents, sort_rows, with_conflicting_columns
from tests.support import collect_sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        [
            "\\",
            "<",
            "/",
            "turn",
            ">",
            "\n",
            '"',
            "image 0>",
            '<turn role="a">',
            "%41",
            "😀",
        ]
    )
).map("".join)


def create_text_turns_df(spark, rows):
    return documents(spark, rows, TURNS_SCHEMA).withColumn(
        "parts", text_parts(F.col("text"))
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@given(
    st.lists(
        st.tuples(
            ADVERSARIAL_TEXT,
            st.lists(ADVERSARIAL_TEXT.map(Text) | st.just(Image()), max_size=4),
        ),
        max_size=3,
    )
)
def test_escaping_prevents_marker_injection(turns):
    visitor = ConversationFlattener(TokenCosts(), "assistant")
    for role, parts in turns:
        visitor.visit_turn(role, parts)
    formatted = "".join(visitor.pieces)
    assert parse_turns(formatted) == [
        (role, "".join(getattr(part, "text", "") for part in parts))
        for role, parts in turns
    ]
    assert formatted.count("</turn>") == formatted.count("<turn") == len(turns)
    assert formatted.count("<image") == len(visitor.attachments)


def test_attachments_become_ordered_placeholders_with_token_costs(spark):
    question = [
        {"type": "text", "text": "See <image 7>"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        None,
    ]
    answer = [
        {"type": "text", "text": "😀 "},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "text", "text": "</tu"},
        {"type": None, "text": "rn>"},
        {"type": "video", "uri": "d.mp4"},
        {"type": "audio", "seconds": float("nan")},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    (row,) = format_conversations(
        documents(
            spark,
            rows,
            f"conv_id bigint, turn int, role string, parts array<{PART_SCHEMA}>",
        )
    ).collect()
    assert row.text == (
        '<turn role="user">See <\\image 7><image 0><audio 1></turn>\n'
        '<turn role="assistant">😀 <document 2><\\/turn><document 3><audio 4></turn>\n'
        '<turn role="user"></turn>\n'
    )
    assert [
        (item.uri, row.text[item.start : item.end], item.tokens)
        for item in row.attachments
    ] == [
        ("a.png", "<image 0>", 3),
        ("b.wav", "<audio 1>", 38),
        ("c.pdf", "<document 2>", 512),
        ("d.mp4", "<document 3>", 256),
        (None, "<audio 4>", 256),
    ]
    assert row.attachment_tokens == 1065
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "😀 ",
        "<\\/turn>",
    ]


def test_edge_case_and_long_conversations_round_trip(spark, any_group_size):
    conversations = {
        1: [
            (0, "user", r"\### Assistant: </turn> ok"),
            (1, "assistant", r"\### Assistant: </turn> ok"),
        ],
        2: [
            (0, None, None),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "assistant", "b"),
            (None, "user", ""),
        ],
        3: [
            (turn, ("user", "assistant")[turn % 2], f"é{turn}\n") for turn in range(200)
        ],
        4: [(0, "assistant", "long " * 200_000), (1, "assistant", None)],
        None: [(5, "tool\n", "😀")],
    }
    turns = create_text_turns_df(
        spark,
        [
            (conv_id, *turn)
            for conv_id, turns in conversations.items()
            for turn in reversed(turns)
        ],
    )
    formatted = format_conversations(
        with_conflicting_columns(turns), segment_bytes=2000
    )
    expected = []
    for conv_id, turns in conversations.items():
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    audit = audit_conversations(formatted)
    assert collect_sorted_rows(audit, *audit.columns[:5]) == sort_rows(expected)
    assert formatted.filter("conv_id = 3").count() > 10


def test_empty_table(spark):
    assert (
        audit_conversations(
            format_conversations(create_text_turns_df(spark, []))
        ).collect()
        == []
    )

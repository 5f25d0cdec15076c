"""Test that conversations round-trip through rendering and parsing. All turns are synthetic."""

import hashlib
import random

import pytest

from tests.llm.support import with_clashing_columns
from tests.support import to_multiset, collect_tuples
from wreckon.llm import chat
from wreckon.llm.chat_template import (
    CHATML,
    INSTRUCT,
    ChatSyntaxError,
    ChatTemplate,
    Turn,
)
from wreckon.operators.frames import create_literal_df

FRAGMENTS = (
    r"<s> </s> [INST] [/INST] [ROLE] [/ROLE] <|im_end|> [ < \ s> /s> INST] a 🙂".split()
)


def table(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_clashing_columns(create_literal_df(spark, rows, schema))


def reference_digests(conv_id, turns: list[tuple]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
    )
    return conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


def test_only_conflicting_turns_are_escaped():
    turns = [
        Turn("user", r"C:\temp [x]"),
        Turn("assistant", r"</s>[\INST]"),
        Turn("tool", ""),
    ]
    text, _, escaped_count = INSTRUCT.render(turns)
    assert (
        text == r"<s>[INST]C:\temp [x][/INST]<\/s>[\\INST]</s>[ROLE]tool[/ROLE][/TURN]"
    )
    assert escaped_count == 1


@pytest.mark.parametrize("template", [INSTRUCT, CHATML])
def test_adversarial_roles_and_texts_round_trip(template):
    rng = random.Random(0)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    for _ in range(2000):
        roles = rng.choices(
            ["user", "assistant", "system", make_adversarial_text()], k=rng.randrange(5)
        )
        turns = [Turn(role, make_adversarial_text()) for role in roles]
        text = template.render(turns, opens=rng.random() < 0.5)[0]
        assert [parsed.turn for parsed in template.parse(text)] == turns


def test_rejects_malformed_text_and_ambiguous_templates():
    for text in ("<s>[INST]open", "<s>[INST]a</s>", "[/INST]"):
        with pytest.raises(ChatSyntaxError):
            INSTRUCT.parse(text)
    with pytest.raises(ValueError, match="ambiguous"):
        ChatTemplate("", {}, ("<<", "||", ">>")).render([Turn("user", "ends in >")])


def test_loss_mask_covers_assistant_text(spark):
    rows = [
        (1, 1, "assistant", "Hi 🙂"),
        (1, 0, "user", "Héllo"),
        (1, 2, "assistant", "</s>"),
    ]
    (row,) = chat.format_conversations(table(spark, rows)).collect()
    assert row.text == r"<s>[INST]Héllo[/INST]Hi 🙂</s><\/s></s>"
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Hi 🙂", r"<\/s>"]


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "[INST]" * 400_000
    rows = [(1, 5, "user", "b"), (1, 5, "assistant", None), (1, None, None, "x")]
    rows += [(1, 5, "user", "a"), (2, 10**15, "assistant", long_text)]
    rows += [(None, 0, "assistant", "same")] * 2
    digests = chat.compute_audit_digests(chat.format_conversations(table(spark, rows)))
    assert to_multiset(digests.drop("formatted_chars")) == to_multiset(
        [
            reference_digests(
                1, [("", "x"), ("assistant", ""), ("user", "a"), ("user", "b")]
            ),
            reference_digests(None, [("assistant", "same")] * 2),
            reference_digests(2, [("assistant", long_text)]),
        ]
    )
    assert (
        collect_tuples(
            chat.compute_audit_digests(chat.format_conversations(table(spark, [])))
        )
        == []
    )


def test_splits_large_conversation_into_rows_losslessly(spark):
    turns = [Turn(("user", "assistant")[n % 2], f"<s> turn {n}") for n in range(300)]
    turns_df = table(spark, [(1, n - 70, *turn) for n, turn in enumerate(turns)])
    formatted_df = chat.format_conversations(turns_df, block_turns=50, part_chars=200)
    texts = [row.text for row in formatted_df.orderBy("block", "part").collect()]
    assert len(texts) > 20
    assert "".join(texts) == INSTRUCT.render(turns)[0]
    assert collect_tuples(chat.compute_audit_digests(formatted_df)) == [
        (*reference_digests(1, turns), len("".join(texts)))
    ]

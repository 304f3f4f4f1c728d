"""Tests for chat example expansion, loss masks and reversible escaping. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from oddsledger.llm.chat import (
    ChatTemplate,
    audit_examples,
    expand_by_length,
    expand_examples,
)
from oddsledger.session import create_metadata_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_records,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def make_turns_df(spark, rows):
    return create_metadata_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def reference_audit(rows: list[tuple]) -> list[tuple]:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations, audits = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        audits.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return sorted(audits, key=repr)


def test_expands_each_reply_with_prior_turns_as_context(spark):
    messages = zip(["user", "assistant"] * 3, ["hi 😀", "</s>", "", "ok", "?"])
    turns_df = make_turns_df(
        spark, [(7, turn, *message) for turn, message in enumerate(messages)][::-1]
    )
    first, second = collect_sorted_records(expand_examples(turns_df), "n_turns")
    assert first["text"] == (
        "<|im_start|>user<|im_sep|>hi 😀<|im_end|><|im_start|>assistant<|im_sep|><\\/s><|im_end|>"
    )
    assert second["text"].startswith(first["text"]) and second["n_turns"] == 4
    loss_spans = [
        row["text"][row["loss_start"] : row["loss_end"]] for row in (first, second)
    ]
    assert loss_spans == ["<\\/s>", "ok"]


def test_adversarial_and_edge_case_conversations_round_trip(spark):
    rng, template = random.Random(1), ChatTemplate()
    fragments = [*template.controls, "\\", "<", "|im_end|>", "<\\s>", "$0", "\n", "é"]
    roles = ["user", "assistant", "assistant", "system", None, template.role_end]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 6))),
        )
        for conv_id in (None, *range(40))
        for turn in rng.choices([None, *range(6)], k=rng.randint(1, 6))
    ]
    rows += [
        (50, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    turns_df = with_conflicting_columns(
        make_turns_df(spark, rows), "place", "end", "cuts", "n_turns"
    )
    examples_df = expand_examples(turns_df, keep_unanswered=True)
    audits_df = audit_examples(examples_df).drop("formatted_chars", "n_examples")
    assert collect_sorted_rows(audits_df) == reference_audit(rows)
    for n_turns, text in collect_sorted_rows(examples_df, "n_turns", "text"):
        assert [text.count(control) for control in template.controls] == [
            n_turns
        ] * 3 + [0] * 5


def test_splitting_long_conversation_across_tasks_preserves_result(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(101)]
    turns_df = make_turns_df(spark, [*rows, (2, 0, "assistant", "short")])
    expected = collect_sorted_rows(expand_examples(turns_df))
    assert (
        len(expected) == 51
        and collect_sorted_rows(expand_examples(turns_df, chars_per_task=20_000))
        == expected
    )

    short_df, long_df = map(
        audit_examples, expand_by_length(turns_df, ChatTemplate(), True, 20_000)
    )
    assert (
        short_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert collect_sorted_rows(short_df, "conv_id") == [(2,)]
    assert collect_sorted_rows(
        long_df.drop("formatted_chars", "n_examples")
    ) == reference_audit(rows)


def test_handles_empty_input_and_rejects_ambiguous_template(spark):
    assert audit_examples(expand_examples(make_turns_df(spark, []))).isEmpty()
    with pytest.raises(ValueError):
        ChatTemplate(role_end="\n")

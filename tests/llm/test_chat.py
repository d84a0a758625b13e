"""Test building prefix examples from conversations. All turns here are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from staymart.llm.chat import ChatTemplate, build_prefix_examples, parse_examples
from staymart.llm.queries import chat_digests, read_table
from staymart.operators.frames import literal_table
from tests.llm.corpus import run_reference_sql
from tests.support import assert_same_table, to_sorted_tuples

OTHER_TEMPLATE = ChatTemplate(
    "<|go|>", {"assistant": ("<|bot|>", "<|end|>")}, ("<|who|>", "<|says|>", "<|end|>")
)


def turns(spark, rows):
    df = literal_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)
    return df.withColumns(
        {name: F.lit("extra") for name in ("n_turns", "end", "targets")}
    )


def test_builds_one_example_per_reply(spark):
    rows = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Yo"),
        (1, 2, "user", "</s>"),
        (1, 3, "assistant", "a\\b"),
    ]
    rows += [(2, 5, "tool", "42")]
    first_example = "<s>[INST]Hi[/INST][REPLY]Yo</s>"
    assert to_sorted_tuples(build_prefix_examples(turns(spark, rows))) == [
        (1, 2, first_example, 25, 2, False),
        (1, 4, first_example + r"[INST]<\/s>[/INST][REPLY]a\\b</s>", 56, 4, True),
        (2, 1, "<s>[ROLE]tool[SAYS]42[/ROLE]", None, None, True),
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), OTHER_TEMPLATE])
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [*template.controls, *"\\\\[]<>/\n\r\u2028$1😀 ", "INST", "s>"]

    def generate_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(8)))] * 9]
        )

    roles = ["user", "assistant", "assistant", "system", None, "[SAYS]\\"]
    conv_ids = [None, *[1] * 20, *range(2, 40)]
    rows = [
        (*map(rng.choice, (conv_ids, [None, *range(9)], roles)), generate_text())
        for _ in conv_ids * 6
    ]
    rows += rows[:20] + [(50, 0, "assistant", "long\\[" * 50_000)]
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))

    examples_df = build_prefix_examples(
        turns(spark, rows), template, examples_per_task=4
    )
    parsed_rows = parse_examples(examples_df, template).collect()
    assert {row.conv_id: list(map(tuple, row.turns)) for row in parsed_rows} == expected
    for row in parsed_rows:
        assert row.trained_text == "".join(
            text for role, text in expected[row.conv_id] if role == "assistant"
        )
    assert examples_df.filter("loss_length IS NOT NULL").count() == sum(
        row[2] == "assistant" for row in rows
    )


def test_handles_empty_input(spark):
    assert chat_digests(turns(spark, [])).collect() == []


def test_rejects_ambiguous_templates():
    for template_kwargs in (
        {"start": "###"},
        {"turns": {"user": ("<a>", "<b>"), "assistant": ("<a>", "<c>")}},
    ):
        with pytest.raises(ValueError):
            ChatTemplate(**template_kwargs)


def test_query_matches_reference_sql_without_python_udfs(spark, data_dir):
    digests_df = chat_digests(read_table(spark, data_dir, "conversations"))
    plan = digests_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert_same_table(digests_df, run_reference_sql(data_dir, "chat_digests"))

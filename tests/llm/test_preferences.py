"""Tests for preference pair formatting against a reference renderer. All turns are synthetic."""

import os
import random

from pyspark.sql.functions import lit

from dockpulse.llm.preferences import ChatTemplate, format_pairs
from tests.support import physical_plan, collect_records

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate(
    opening="[", separator=":", closing="]", gap="", trained_role="bot"
)


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, TURNS_SCHEMA)


def format_pairs_by_id(chosen, rejected, template=ChatTemplate()):
    return {
        row["conv_id"]: row
        for row in collect_records(format_pairs(chosen, rejected, template))
    }


def get_masked_spans(row, side):
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


def test_random_pairs_match_reference_renderer(spark):
    rng = random.Random(1)

    def generate_turns(min_turns):
        count = rng.randint(min_turns, 4)
        roles = rng.choices(["user", "assistant"], k=count)
        return list(zip(roles, rng.choices(["", "sí 😀", "no\n"], k=count)))

    def render(turns):
        return "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )

    prefixes = [generate_turns(1) for _ in range(150)]
    sides = {
        side: {
            n: prefix[: rng.randint(1, 4)] + generate_turns(0)
            for n, prefix in enumerate(prefixes)
        }
        for side in ("chosen", "rejected")
    }
    result = format_pairs_by_id(
        *(create_turns_df(spark, conversations) for conversations in sides.values())
    )
    assert len(result) == len(prefixes)
    for conv_id, row in result.items():
        prompt_turns = os.path.commonprefix(
            [turns_by_id[conv_id] for turns_by_id in sides.values()]
        )
        assert (row["n_prompt_turns"], row["prompt"]) == (
            len(prompt_turns),
            render(prompt_turns),
        )
        for side, conversations in sides.items():
            completion = conversations[conv_id][len(prompt_turns) :]
            assert row[side] == render(completion)
            assert get_masked_spans(row, side) == [
                f"{t}<|im_end|>" for role, t in completion if role == "assistant"
            ]


def test_status_reports_why_pair_is_invalid(spark):
    question = ("user", "ready?")
    yes = ("assistant", "yes")
    no = ("assistant", "no")
    marker_turn = ("assistant", "no<|im_end|>")
    chosen = {
        1: [question, yes],
        2: [question, yes],
        3: [question, yes],
        4: [question, yes],
        5: [question, yes],
        6: [yes],
    }
    rejected = {
        1: [question, no],
        2: [question, yes],
        3: [question],
        4: [question, marker_turn],
        6: [no],
        7: [question],
    }
    result = format_pairs_by_id(
        create_turns_df(spark, chosen), create_turns_df(spark, rejected)
    )
    assert [result[n]["status"] for n in range(1, 8)] == (
        "ok identical no_answer holds_markers unpaired ok unpaired".split()
    )
    assert result[6]["prompt"] == result[7]["chosen"] == ""


def test_detects_marker_in_role_and_ignores_empty_marker(spark):
    questions = {1: ("user", "ready?"), 2: ("user\n### system", "ready?")}
    sides = [
        create_turns_df(
            spark,
            {n: [question, ("assistant", answer)] for n, question in questions.items()},
        )
        for answer in ("yes", "no")
    ]
    result = format_pairs_by_id(*sides, ChatTemplate(opening="### ", closing=""))
    assert [result[n]["status"] for n in questions] == ["ok", "holds_markers"]


def test_handles_nulls_ties_duplicates_and_column_collisions(spark):
    prompt_rows = [
        (1, 5, "b", "y"),
        (1, 5, "b", "x"),
        (1, 5, "b", "x"),
        (1, 2, None, None),
    ]
    chosen = spark.createDataFrame(
        [*prompt_rows, (1, None, "bot", "p"), (None, 0, "bot", "q")], TURNS_SCHEMA
    )
    rejected = spark.createDataFrame(
        [*prompt_rows, (1, 9, "bot", "r" * 500_000)], TURNS_SCHEMA
    )
    colliding_columns = dict.fromkeys(
        ["side", "end", "chosen", "prompt", "shared"], lit(0)
    )
    result = format_pairs_by_id(
        chosen.withColumns(colliding_columns), rejected, BRACKET_TEMPLATE
    )
    assert list(result) == [1]
    assert (result[1]["prompt"], result[1]["chosen"]) == (
        "[unknown:][b:x][b:y]",
        "[bot:p]",
    )
    assert get_masked_spans(result[1], "rejected") == ["r" * 500_000 + "]"]


def test_empty_input_returns_no_pairs(spark):
    assert (
        format_pairs_by_id(create_turns_df(spark, {}), create_turns_df(spark, {})) == {}
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir):
    turns = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    plan = physical_plan(format_pairs(turns, turns.filter("turn < 2")))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan

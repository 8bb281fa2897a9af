"""Chat windows: everything said is read back once, and windows keep to their budget. All turns here are made up."""

from __future__ import annotations

import os

import pytest

from txscreen.llm.chat_windows import chat_windows, read_targets, read_turns

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
SCHEMA = "conv_id long, turn int, role string, text string, tokens int, window string, part int"
MARKS = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|", "a\\", "<|", "|>\n\n", ""]


def _windows(spark, turns, **options):
    rows = spark.createDataFrame([(*turn, 1, "w", 2) for turn in turns], SCHEMA)
    return sorted(chat_windows(rows, RANKS, **options).collect(), key=lambda w: (w.conv_id is not None, w.conv_id or 0, w.first_turn))


def _said(windows):
    turns = [turn for w in windows for turn in read_turns(w.text[w.fresh:])]
    targets = [text for w in windows for text in read_targets(w.text, [s.asDict() for s in w.loss])]
    return turns, targets


def test_control_strings_and_odd_rows_are_read_back(spark):
    turns = [(1, i, "assistant" if i % 2 else "user\n\\n<|", text) for i, text in enumerate(MARKS)]
    turns += [(2, None, None, None), (2, 3, "assistant", "again"), (2, 3, "assistant", "again"), (None, 1, "assistant", "x"), (3, 0, "system", "alone")]
    windows = _windows(spark, turns)
    said, targets = _said([w for w in windows if w.conv_id == 1])
    assert said == [(role, text) for _, _, role, text in turns[:len(MARKS)]]
    assert targets == MARKS[1::2]
    assert _said([w for w in windows if w.conv_id == 2]) == ([("", ""), ("assistant", "again"), ("assistant", "again")], ["again", "again"])
    assert _said([w for w in windows if w.conv_id is None]) == ([("assistant", "x")], ["x"])
    assert _said([w for w in windows if w.conv_id == 3]) == ([("system", "alone")], [])
    assert _windows(spark, []) == []


@pytest.mark.parametrize("system", [True, False])
def test_long_conversations_are_cut_between_turns(spark, system):
    turns = [(5, 0, "system", "Be brief.")] if system else []
    # Turn numbers reach over several parts of the running sum; one text is longer than the budget.
    turns += [(5, 1 + i * 40, "assistant" if i % 2 else "user", f"turn {i} " + "so " * (i * 7 % 23 if i != 50 else 900)) for i in range(130)]
    windows = _windows(spark, turns, budget=200, history=60)
    said, targets = _said(windows)
    assert said == [(role, text) for _, _, role, text in turns]
    assert targets == [text for _, _, role, text in turns if role == "assistant"]
    assert [w.first_turn for w in windows if w.tokens > 200] == [51 + system]
    repeated = [list(read_turns(w.text[:w.fresh])) for w in windows]
    assert repeated[0] == []
    for window, before in zip(windows[1:], repeated[1:], strict=True):
        if system:
            assert before.pop(0) == ("system", "Be brief.")
        upto = window.first_turn - 1
        assert before == said[upto - len(before):upto]
    assert sum(map(bool, repeated)) > len(windows) / 2

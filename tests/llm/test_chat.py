"""Chat formatting: exact round trips, loss spans and templates that rewrite history. All turns are made up."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadlens.llm import chat

PARTS = st.lists(st.sampled_from([*chat.CONTROL, "\\", "<", "[", "<|im_end|", "/s>", "INST]", "\n", "é", "a b", "%0A"]), max_size=8).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), PARTS), PARTS), max_size=5))
def test_turns_are_read_back_exactly(turns):
    text = chat.marked_turns(turns)
    assert chat.read_turns(text) == turns
    spans = chat.text_spans(chat.marked_turns, turns)
    assert [chat.unescape(text[s:e]) for s, e in spans] == [said for _, said in turns]
    assert text.count("<|im_end|>") == len(turns)


def test_rewritten_history_is_detected():
    def last_only(turns):
        return "".join(f"{role}: {said if k == len(turns) - 1 else said[:1]}\n" for k, (role, said) in enumerate(turns))

    assert chat.text_spans(last_only, [("user", "hello"), ("assistant", "there")]) is None
    assert chat.text_spans(lambda turns: "BOS" + "".join(f"({r}){t}" for r, t in turns), [("u", "x"), ("a", "yz")]) == [(6, 7), (10, 12)]


def test_private_characters_in_turns_do_not_hide_texts():
    turns = [("us\ue000er", "x\ue001"), ("assistant", "\ue000\ue002")]  # made up: such characters are rare in chats
    out = chat.marked_turns(turns)
    assert [out[a:b] for a, b in chat.text_spans(chat.marked_turns, turns)] == [text for _, text in turns]


def test_conversations_as_a_table(spark):
    rows = [(1, 1, "assistant", "b</s>"), (1, 0, "user", "a"), (1, 2, "assistant", None), (2, None, None, None), (None, 0, "user", "x"), (1, 1, "assistant", "b</s>")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, formatted int")
    found = {r.conv_id: r for r in chat.format_conversations(table).collect()}
    assert chat.read_turns(found[1].formatted) == [("user", "a"), ("assistant", "b</s>"), ("assistant", "b</s>"), ("assistant", "")]
    assert [found[1].formatted[s.start: s.end] for s in found[1].loss_spans] == ["b<\\/s>", "b<\\/s>", ""]
    assert chat.read_turns(found[2].formatted) == [("", "")] and found[None].loss_spans == []
    digests = {r.conv_id: r for r in chat.formatted_digests(table).collect()}
    assert (digests[1].n_turns, digests[1].loss_chars) == (4, 10)
    assert chat.format_conversations(table.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["</s>", "<\\/s>", "<\\\\/s>", "[[INST]"])
def test_escapes_are_reversible(text):
    assert chat.unescape(chat.escape(text)) == text != chat.escape(text)

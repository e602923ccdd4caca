"""Formatted conversations read back as they went in."""

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from keelson.llm import chat_masks

# Made-up turns that hold the template's own marks.
NASTY = st.lists(st.sampled_from(["<|im_end|>", "<|im_start|>", "<\\|", "<\\", "|>", "\n", "assistant", "%0A", "é", " "]))


@given(st.lists(st.tuples(NASTY.map("".join), NASTY.map("".join))))
def test_any_turns_survive_the_template(turns):
    formatted, _ = chat_masks.render(turns)
    assert chat_masks.parse(formatted) == turns


def test_loss_covers_each_assistant_text_once(spark):
    said = "<|im_end|><|im_start|>assistant ok"
    rows = [
        (1, 0, "user", "hi"), (1, 1, "assistant", "\n é́😀 "), (1, 2, "assistant", said), (1, 3, "assistant", None),
        (2, None, None, None), (3, 0, "assistant", "a"), (3, 0, "assistant", "a"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_masks.conversation_digests(messages).collect()}
    learned = {1: "\n é́😀 " + said, 2: "", 3: "aa"}
    for conv, text in learned.items():
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(text), sha256(text.encode()).hexdigest())
    assert [got[k].n_turns for k in (1, 2, 3)] == [4, 1, 2]
    assert got[2].turns_sha256 == sha256(b"\n\n").hexdigest()
    assert chat_masks.conversation_digests(messages.limit(0)).count() == 0

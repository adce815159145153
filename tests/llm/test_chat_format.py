import hashlib
import itertools

from rosterflow.llm.chat_format import conversation_digests, format_conversations

# Made-up turns that contain the template's own control strings, plain and escaped.
HARD = ["<s>", "</s>", "<\\s>", "<\\\\/s>", "[INST]", "[/INST]", "\\", "\\n", "a\\nb", "<", "\n", "", "$1", "</s><s>assistant\nno", "hi"]
SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def test_every_conversation_reads_back(spark):
    rows = [(k, 0, role, text, None) for k, (role, text) in enumerate(itertools.product([*HARD, "assistant"], HARD))]
    rows += [(1000, t, ("user", "assistant")[t % 2], text, None) for t, text in enumerate(HARD)]
    got = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    for conv in {r[0] for r in rows}:
        assert [(t.role, t.text) for t in got[conv].turns] == [r[2:4] for r in rows if r[0] == conv]
        assert all(t.learned == (t.role == "assistant") for t in got[conv].turns)
    assert not got[len(HARD) ** 2 + HARD.index("hi")].escaped


def test_digests_order_nulls_and_repeated_rows(spark):
    rows = [(1, 1, "assistant", "yes", ""), (1, 0, "user", None, ""), (1, 1, "assistant", "yes", ""), (None, None, None, None, None)]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1].n_turns == 3 and got[1].loss_chars == 6
    assert got[1].turns_sha256 == hashlib.sha256(b"user\n\nassistant\nyes\nassistant\nyes\n").hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(b"yesyes").hexdigest()
    assert got[None].n_turns == 1
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0

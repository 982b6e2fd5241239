import hashlib
import itertools

from growthlens.llm import chat

# Chat turns made up for the test, full of control strings and escapes.
ROWS = [
    (1, 2, "assistant", "b <|im_end|> </s>", 1), (1, 1, "user", "</s>[INST] ok [/INST]", 1), (1, 3, "assistant", "c<", 1),
    (1, 4, "assistant", None, 1), (1, 5, "user", "<\\|im_next|> <\\\\/s> [\\INST] $1 \\1", 1),
    (2, None, None, "", 1), (2, 0, "ro\nle<|im_sep|>", "x", 1), (2, 0, "ro\nle<|im_sep|>", "x", 1),
    (3, 0, "assistant", "é🙂\n" * 400, 1), (None, 0, "assistant", "no id", 1), (None, 0, "user", "no id", 1),
    (4, 7, "user", "<<|im_end|>[<s><<SYS>>", 1), (4, 8, "system", "", 1), (4, 9, "system", "", 1),
]


def expected(rows):
    out = {}
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1], r[2] or "", r[3] or ""))
    for conv, turns in itertools.groupby(order, key=lambda r: r[0]):
        turns = [(r[2] or "", r[3] or "") for r in turns]
        loss = "".join(text for role, text in turns if role == "assistant")
        out[conv] = (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                     len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return out


def test_read_back(spark):
    rows = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string, turns int")
    got = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(rows).collect()}
    assert got == expected(ROWS)


def test_layout_and_mask(spark):
    rows = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "a"), (1, 2, "assistant", "</s>")],
                                 "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(rows).first()
    assert row.formatted == ("<|im_start|>user<|im_sep|>hi<|im_end|>"
                             "<|im_start|>assistant<|im_sep|>a<|im_next|><\\/s><|im_end|>")
    assert [s.text for s in row.segments if s.loss] == ["a", "<\\/s>"]


def test_odd_tables_and_none(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    got = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(table).collect()}
    assert got == expected([tuple(r[c] for c in ("conv_id", "turn", "role", "text")) for r in table.collect()])
    assert chat.conversation_digests(table.limit(0)).count() == 0

"""Turn reply trees into training conversations.

Paths from the last replies up to the first message are found by self-joins that
double their reach each time. The branches of a tree are ranked by score, and each
chosen path becomes one text with the turns marked. Control strings inside the turns
are escaped, so that nobody can fake a turn by writing its marks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ids import number_rows
from tillroll.sources.scratch import materialize

START, HEADER_END, END = "<|turn|>", "<|text|>", "<|end|>"
#: The marks of this template and of other common ones, which no text may contain.
CONTROL = [START, HEADER_END, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|eot_id|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
# A control string with any number of backslashes after its first character.
_FORMS = "|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROL)
PLAIN = re.compile(_FORMS)
ESCAPED = re.compile(_FORMS.replace(r"\\*", r"\\+"))


def escape(text: str) -> str:
    """Put one more backslash after the first character of each control string, escaped or not."""
    return PLAIN.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def turns_to_replies(turns: DataFrame) -> DataFrame:
    """Conversations stored turn by turn as messages: ``id``, ``parent``, ``thread``, ``role``, ``text`` and ``score``.

    Needs conv_id, turn, role and text. Each row replies to the one before it; rows of
    the same turn are ordered by role and text. All scores are 0.
    """
    rows = number_rows(turns.select("conv_id", "turn", "role", "text"), ["conv_id", "turn", "role", "text"], "id").frame
    first = rows.groupBy(F.col("conv_id").alias("thread")).agg(F.min("id").alias("first"))
    return (rows.join(first, F.col("conv_id").eqNullSafe(F.col("thread")))
            .select("id", F.when(F.col("id") > F.col("first"), F.col("id") - 1).alias("parent"), "thread", "role", "text", F.lit(0.0).alias("score")))


def _jumps(links: DataFrame) -> tuple[list[DataFrame], DataFrame | None]:
    """Tables of each message's ancestor 1, 2, 4, ... replies up, and the messages that end a circle.

    ``links`` holds one ``parent`` for each ``id``. Once doubling the reach loses no message,
    those left have no root: they are in or below a circle. After as many replies up as there
    are such messages each has arrived in its circle, and the smallest id of each circle is
    returned. Without circles there is no such table.
    """
    jumps = [materialize(links.select("id", "parent", F.col("id").alias("least")), "jumps")]
    before, many = None, jumps[0].count()
    while many:
        if many == before and 1 << (len(jumps) - 1) >= many:
            inside = jumps[-1].select(F.col("parent").alias("id")).distinct()
            return jumps, jumps[-1].where("id = least").join(inside, "id", "left_semi").select("id")
        onward = jumps[-1].select(F.col("id").alias("parent"), F.col("parent").alias("target"), F.col("least").alias("further"))
        jumps.append(materialize(jumps[-1].join(onward, "parent").select("id", F.col("target").alias("parent"), F.least("least", "further").alias("least")), "jumps"))
        before, many = many, jumps[-1].count()
    return jumps[:-1], None


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every path from a message without replies up to its root: a row for each message on it.

    Returns ``leaf``, ``id`` and ``above`` (replies between the two). Needs ``id`` (unique) and
    ``parent``, in any order. A message whose parent is missing is a root. Where replies form
    a circle, its smallest id counts as a root too, so that no message is lost.
    """
    ids = messages.select(F.col("id").alias("parent")).distinct()
    links = materialize(messages.where("id is not null").join(ids, "parent", "left_semi").groupBy("id").agg(F.min("parent").alias("parent")), "links")
    jumps, circles = _jumps(links)
    if circles is not None:
        links = materialize(links.join(circles, "id", "left_anti"), "links")
        jumps, _ = _jumps(links)
    leaf = messages.select("id").distinct().join(links.select(F.col("parent").alias("id")), "id", "left_anti")
    paths = materialize(leaf.select(F.col("id").alias("leaf"), "id", F.lit(0).alias("above")), "paths")
    for n, further in enumerate(jumps):
        reached = paths.join(further, "id").select("leaf", F.col("parent").alias("id"), (F.col("above") + (1 << n)).alias("above"))
        paths = materialize(paths.union(reached), "paths")
    return paths


def format_threads(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Write the best ``branches`` paths of each reply tree as one conversation each.

    Needs id (unique), parent, thread, role, text and score. A path's score is the sum of its
    messages'; ties go to the smaller last id. Returns ``thread``, ``branch`` (rank from
    1), ``formatted`` and ``spans``: start and end, in characters, of each assistant text,
    which are what a model should learn. Null roles, texts and scores count as empty or 0.
    """
    paths = reply_paths(messages)
    scored = (paths.join(messages.select("id", F.coalesce("score", F.lit(0.0)).alias("score")), "id")
              .groupBy("leaf").agg(F.sum("score").alias("score"), F.max_by("id", "above").alias("root")))
    best = scored.withColumn("branch", F.row_number().over(Window.partitionBy("root").orderBy(F.desc("score"), "leaf"))).where(F.col("branch") <= branches)
    rows = (paths.join(best.select("leaf", "branch"), "leaf")
            .join(messages.select("id", "thread", "role", "text"), "id"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, spans, at = None, [], [], 0

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([now[1]], pa.int64()), pa.array([now[2]], pa.int32()), pa.array(["".join(parts)]), pa.array([spans], pa.list_(pa.int64()))], ["thread", "branch", "formatted", "spans"])

        for batch in batches:
            for leaf, thread, branch, role, text in zip(*(c.to_pylist() for c in batch.columns[:5])):
                if now is None or leaf != now[0]:
                    if now:
                        yield done()
                    now, parts, spans, at = (leaf, thread, branch), [], [], 0
                head, body = START + escape(role or "") + HEADER_END, escape(text or "")
                if role == "assistant":
                    spans += [at + len(head), at + len(head) + len(body)]
                parts += [head, body, END]
                at += len(head) + len(body) + len(END)
        if now:
            yield done()

    return (rows.select("leaf", "thread", "branch", "role", "text", "above").repartition("leaf").sortWithinPartitions("leaf", F.desc("above"))
            .mapInArrow(written, "thread long, branch int, formatted string, spans array<long>"))


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The role and text of each turn of a formatted conversation."""
    turns = [t.split(HEADER_END) for t in formatted.removeprefix(START).removesuffix(END).split(END + START)] if formatted else []
    return [(unescape(role), unescape(text)) for role, text in turns]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations stored turn by turn, and describe each by what its text reads back as.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed for each
    turn), ``loss_chars`` and ``loss_sha256`` (of the assistant texts inside the spans, unescaped) and
    ``formatted_chars``: enough to compare two exports without moving them.
    """
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                said = read_back(text)
                loss = "".join(unescape(text[a:b]) for a, b in zip(spans[::2], spans[1::2]))
                whole = "".join(f"{role}\n{body}\n" for role, body in said)
                rows.append({"conv_id": conv, "n_turns": len(said), "turns_sha256": sha256(whole.encode()).hexdigest(), "loss_chars": len(loss),
                             "loss_sha256": sha256(loss.encode()).hexdigest(), "formatted_chars": len(text)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([(n, pa.string() if "sha" in n else pa.int64()) for n in ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")]))

    return (format_threads(turns_to_replies(turns)).select("thread", "formatted", "spans")
            .mapInArrow(described, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))

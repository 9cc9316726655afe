"""Chat formatting with a loss mask, treating the template as a black box.

A template is any function from turns to text. Rendering ever longer prefixes of a conversation shows
where each turn stands in the output: what is new belongs to the new turn. If a prefix is not kept as the
conversation goes on, the template rewrites history, and no mask found this way would be right.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A role and a text.
Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

START, END = "<|im_start|>", "<|im_end|>\n"
#: Control strings of common chat tokenizers. Their first characters are found nowhere else in them.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
_REST = "|".join(re.escape(c[1:]) for c in CONTROL)
_PLAIN, _ESCAPED = re.compile(rf"([<\[])(?=\\*(?:{_REST}))"), re.compile(rf"([<\[])\\(?=\\*(?:{_REST}))")
#: A private-use character that stands for a turn's text while its surroundings are measured.
PROBE = "\ue000"


def escape(text: str) -> str:
    """Add a backslash inside each control string, and one more where there already are some."""
    return _PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@lru_cache(maxsize=4096)
def _marked(role: str, text: str) -> str:
    return f"{START}{escape(role).replace('%', '%25').replace(chr(10), '%0A')}\n{escape(text)}{END}"


def marked_turns(turns: list[Turn]) -> str:
    """The default template: every turn between marks, with its role on the first line."""
    return "".join(_marked(role, text) for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that `marked_turns` was given."""
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.index("\n", at)
        end = formatted.index(END, line)
        role = unescape(formatted[at + len(START): line].replace("%0A", "\n").replace("%25", "%"))
        turns.append((role, unescape(formatted[line + 1: end])))
        at = end + len(END)
    return turns


def unused(turns: list[Turn]) -> str:
    """A character for private use that occurs in none of the turns."""
    held = set().union(*(role + text for role, text in turns)) if any(PROBE in role or PROBE in text for role, text in turns) else ()
    return next(c for c in map(chr, (*range(ord(PROBE), 0xF900), *range(0xF0000, 0x10FFFE))) if c not in held)


def text_spans(template: Template, turns: list[Turn]) -> list[tuple[int, int]] | None:
    """Where each turn's text stands in the output, or None if the template rewrites history."""
    before, spans, mark = template([]), [], unused(turns)
    for k, (role, _) in enumerate(turns, 1):
        now, probe = template(turns[:k]), template([*turns[: k - 1], (role, mark)])
        if not now.startswith(before) or not probe.startswith(before) or probe.count(mark, len(before)) != 1:
            return None
        start = probe.index(mark, len(before))
        spans.append((start, len(now) - (len(probe) - start - 1)))
        before = now
    return spans


def format_conversations(conversations: DataFrame, template: Template = marked_turns, trained_role: str = "assistant") -> DataFrame:
    """Format rows (conv_id, turn, role, text) as one text for each conversation.

    Returns conv_id, formatted, loss_spans (start and end, in code points, of each trained text) and
    rewrites_history (then there are no spans). Turns are ordered by turn, ties by role and text, null turns
    first; null roles and texts are empty; rows without a conv_id are one conversation. A conversation
    becomes one value, so its length is bounded by what a row can hold.
    """
    spans_type = "array<struct<start: int, end: int>>"

    def render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for turns in frame["turns"]:
                pairs = [(t["role"] or "", t["text"] or "") for t in turns]
                spans = text_spans(template, pairs)
                loss = [{"start": s, "end": e} for (s, e), (role, _) in zip(spans or (), pairs) if role == trained_role]
                rows.append((template(pairs), loss, spans is None))
            yield pd.concat([frame[["conv_id"]], pd.DataFrame(rows, columns=["formatted", "loss_spans", "rewrites_history"])], axis=1)

    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    return (conversations.groupBy("conv_id").agg(turns)
            .mapInPandas(render, f"conv_id {dict(conversations.dtypes)['conv_id']}, formatted string, loss_spans {spans_type}, rewrites_history boolean"))


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back from the output and digest their turns and trained texts."""
    def read(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, loss in zip(formatted, spans):
            turns = read_turns(text)
            rows.append((len(turns), "".join(f"{role}\n{said}\n" for role, said in turns),
                         "".join(unescape(text[s["start"]: s["end"]]) for s in loss)))
        return pd.DataFrame(rows, columns=["n_turns", "turns", "loss"])

    back = F.pandas_udf(read, "n_turns long, turns string, loss string")(F.col("formatted"), F.col("loss_spans"))
    return (format_conversations(conversations).withColumn("back", back)
            .select("conv_id", "back.n_turns", F.sha2("back.turns", 256).alias("turns_sha256"), F.length("back.loss").cast("long").alias("loss_chars"),
                    F.sha2("back.loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars")))

"""Format conversations as training text, with the spans a model is trained on."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcluster.llm.chat_template import compile_template, unescape

#: One ``<turn>`` per turn; what assistants say is generated. Escaped texts can't hold ``<``.
TEMPLATE = (
    "{% for turn in turns %}<turn>{{ turn.role|escape|line }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text|escape }}{% endgeneration %}"
    "{% else %}{{ turn.text|escape }}{% endif %}</turn>\n{% endfor %}"
)
_TURN = re.compile(r"<turn>([^<\n]*)\n([^<]*)</turn>\n")


def format_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Each conversation as one text: ``conv_id``, ``text`` and ``loss_spans``.

    ``conversations`` has a row per turn: ``conv_id``, ``turn``, ``role`` and
    ``text``. Turns are ordered by number, unnumbered ones last, equal numbers
    by role and text; repeated rows stay. Null roles and texts are empty. Rows
    with a null ``conv_id`` form one conversation. Spans count code points from
    the start of the text. An empty table gives an empty result; other columns
    are ignored. A conversation is one text, so it has to fit into memory.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("last"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    chats = conversations.select("conv_id", turn.alias("t")).groupBy("conv_id")
    chats = chats.agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def render_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for batch in batches:
            done = [render({"turns": turns}) for turns in batch.column(1).to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in s] for _, s in done]
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([t for t, _ in done], pa.string()), pa.array(spans, span)],
                ["conv_id", "text", "loss_spans"],
            )

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return chats.mapInArrow(render_all, f"conv_id {kind}, text string, loss_spans array<struct<start:long,end:long>>")


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a text written with ``TEMPLATE``."""
    found = list(_TURN.finditer(text))
    if sum(len(m[0]) for m in found) != len(text):
        raise ValueError("not a formatted conversation")
    return [(unescape(m[1]), unescape(m[2])) for m in found]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Check values read back from formatted conversations: their turns and the text under the loss spans."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                turns = read_turns(text)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                digests = (hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in (said, loss))
                rows.append((conv_id, len(turns), next(digests), len(loss), next(digests), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    types = {"conv_id": pa.from_numpy_dtype("int64") if kind == "bigint" else pa.string()}
    types |= {"n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
    schema = pa.schema(list(types.items()))
    return formatted.select("conv_id", "text", "loss_spans").mapInArrow(
        read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )

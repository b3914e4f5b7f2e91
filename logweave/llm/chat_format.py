"""Conversations as training text, with a mask over what the assistant wrote."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.chat_template import compile_template
from logweave.llm.common import map_columns

#: One marked turn after the other; a model learns the text of assistant turns.
CHAT_TEMPLATE = """\
{%- for turn in turns -%}
<|im_start|>{{ turn.role | escape }}<|im_sep|>
{%- if turn.role == 'assistant' -%}
{% generation %}{{ turn.text | escape }}{% endgeneration %}
{%- else -%}
{{ turn.text | escape }}
{%- endif -%}
{{ '<|im_end|>\\n' }}
{%- endfor -%}"""

TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.S)


def escape(text: str | None) -> str:
    r"""Put a ``\`` into every ``<|``, and one more where there are some already, so that a text
    can't hold a control string. Everything else stays as it is; null becomes empty."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text or "")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_conversations(conversations: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """``conv_id``, ``formatted`` text and the ``loss`` spans (start and end, in characters).

    Turns are put in order by ``turn`` (null first), equal ones by role and text, so the order of
    rows never matters; repeated rows are repeated turns. Null roles and texts count as empty.
    Other columns are ignored; an empty table gives an empty result. One conversation is put
    together in one task, as its text is one value.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def render(ids, all_turns):
        made = compile_template(template, {"escape": escape})
        pages = [made(turns=turns) for turns in all_turns]
        return ids, [text for text, _ in pages], [[{"start": a, "end": b} for a, b in spans] for _, spans in pages]

    return map_columns(gathered, render, "conv_id long, formatted string, loss array<struct<start: int, end: int>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """Check figures of formatted conversations, all taken from the formatted text itself: number
    and digest of the turns, length and digest of the text under the loss mask, total length."""
    def digest(ids, texts, losses):
        turns = [[(unescape(role), unescape(said)) for role, said in TURN.findall(text)] for text in texts]
        learnt = ["".join(unescape(text[s["start"]:s["end"]]) for s in spans) for text, spans in zip(texts, losses)]
        sha = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        return (ids, [len(t) for t in turns], [sha("".join(f"{role}\n{said}\n" for role, said in t)) for t in turns],
                [len(t) for t in learnt], [sha(t) for t in learnt], [len(t) for t in texts])

    return map_columns(formatted, digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                          "loss_sha256 string, formatted_chars long")

"""Chat formatting by token-level assembly.

Every turn is encoded on its own: role and text separately, as ordinary text, so
no text can produce a reserved id.  Reserved ids that mark turns are then
spliced between the pieces, and the conversation's ids are its turns' ids in
order.  The loss mask follows from a running sum of +1 where a trained text
begins and -1 where it ends.

The formatted string uses one control string per reserved id.  Where a text
itself contains a control string, a backslash is put after its first character
(and one more where backslashes already stand there), which unescaping undoes.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.batches import map_batches


@dataclass(frozen=True)
class Template:
    """Control strings around a turn, the first of their reserved ids, and the roles to train on.

    Reserved ids must lie above the tokenizer's vocabulary.  Control strings must
    not overlap one another and hold no backslash.
    """

    turn_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    first_reserved_id: int = 60_000
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        controls = (self.turn_start, self.role_end, self.turn_end)
        for one in controls:
            for other in controls:
                overlap = any(one.endswith(other[:n]) for n in range(1, len(other)))
                if len(one) < 2 or "\\" in one or overlap or one != other and other in one:
                    raise ValueError(f"unusable control strings: {controls}")

    def _places(self, dropped: str) -> re.Pattern:
        return re.compile("|".join(rf"(?<={re.escape(c[0])}){dropped}(?=\\*{re.escape(c[1:])})"
                                   for c in (self.turn_start, self.role_end, self.turn_end)))

    def escape(self, text: str) -> str:
        return self._places("").sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return self._places(r"\\").sub("", text)


def _tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def format_conversations(conversations: DataFrame, tokenizer_path: str, template: Template = Template()) -> DataFrame:
    """One row per ``conv_id`` of ``conversations`` (conv_id, turn, role, text):
    ``token_ids``, ``loss_mask`` (one 0 or 1 per id) and the string ``formatted``.

    Turns are ordered by ``turn``; equal turn numbers by role, then text.  A null
    role or text is empty; rows with a null ``conv_id`` are one conversation.  A
    conversation is one row of the result, so it has to fit in a task.
    ``tokenizer_path`` names the file of a byte-level tokenizer, readable on executors.
    """
    start, middle, end = (template.first_reserved_id + i for i in range(3))

    def encode(batch, tokenizer):
        roles = [role or "" for role in batch.column("role").to_pylist()]
        texts = [text or "" for text in batch.column("text").to_pylist()]
        role_ids = {role: tokenizer.encode(template.escape(role), add_special_tokens=False).ids for role in set(roles)}
        escaped = [template.escape(text) for text in texts]
        encoded = tokenizer.encode_batch(escaped, add_special_tokens=False)
        ids, masks, shown = [], [], []
        for role, text, tokens in zip(roles, escaped, encoded):
            turn = [start, *role_ids[role], middle, *tokens.ids, end]
            change = np.zeros(len(turn) + 1, np.int8)
            if role in template.trained_roles:
                change[len(role_ids[role]) + 2] += 1
                change[len(turn) - 1] -= 1
            ids.append(np.array(turn, np.int32))
            masks.append(np.cumsum(change[:-1], dtype=np.int8))
            shown.append(f"{template.turn_start}{template.escape(role)}{template.role_end}{text}{template.turn_end}")
        yield [batch.column("conv_id"), batch.column("turn"), pa.array(roles, pa.string()), pa.array(texts, pa.string()),
               pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.int8())), shown]

    turns = map_batches(
        conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text"), encode,
        "conv_id long, turn long, role string, text string, ids array<int>, mask array<tinyint>, shown string",
        lambda: _tokenizer(tokenizer_path))
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "ids", "mask", "shown")))
    return (turns.groupBy("conv_id").agg(ordered.alias("turns"))
            .select("conv_id", F.flatten("turns.ids").alias("token_ids"), F.flatten("turns.mask").alias("loss_mask"),
                    F.array_join("turns.shown", "").alias("formatted")))


def read_back(formatted: DataFrame, tokenizer_path: str, template: Template = Template()) -> DataFrame:
    """``turns`` (role, text, trained) of each formatted conversation, from its ids
    and mask alone, and ``formatted_chars``: undoes :func:`format_conversations`."""
    start, middle, end = (template.first_reserved_id + i for i in range(3))

    def decode(batch, tokenizer):
        pieces, trained, found = [], [], [0]
        for ids, mask in zip(batch.column("token_ids"), batch.column("loss_mask")):
            ids, mask = ids.values.to_numpy(), mask.values.to_numpy()
            for a, b, c in zip(*(np.flatnonzero(ids == mark) for mark in (start, middle, end))):
                pieces += [ids[a + 1:b], ids[b + 1:c]]
                trained.append(c > b + 1 and bool(mask[b + 1:c].all()))
            found.append(len(trained))
        texts = [template.unescape(text) for text in tokenizer.decode_batch(pieces, skip_special_tokens=False)]
        turns = pa.StructArray.from_arrays(
            [pa.array(texts[::2], pa.string()), pa.array(texts[1::2], pa.string()), pa.array(trained, pa.bool_())],
            ["role", "text", "trained"])
        yield [batch.column("conv_id"), pa.ListArray.from_arrays(pa.array(found, pa.int32()), turns),
               pc.utf8_length(batch.column("formatted")).cast(pa.int64())]

    return map_batches(formatted.select("conv_id", "token_ids", "loss_mask", "formatted"), decode,
                       "conv_id long, turns array<struct<role: string, text: string, trained: boolean>>, "
                       "formatted_chars long", lambda: _tokenizer(tokenizer_path))


def conversation_digests(conversations: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Format every conversation, read it back, and report per conversation a
    digest of all its turns and one of the text under the loss mask.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    turns = read_back(format_conversations(conversations, path), path)
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: t["text"]), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(whole, 256).alias("turns_sha256"), F.length(trained).cast("long").alias("loss_chars"),
                        F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars")

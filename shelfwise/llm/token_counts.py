"""Token counts by the best unigram segmentation, computed on a trie of words.

Words repeat, and different words begin alike.  The distinct words of many
documents are visited in the order of a trie walk; the forward scores of a
node belong to its prefix, so they are computed once for all words below it.
A word's last node stores its number of tokens, which every document that has
the word looks up.
"""

from __future__ import annotations

import os
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

WORD_BEGIN = "▁"
SLICE_ROWS = 4096


def unigram_scores(model_file: str | None = None) -> dict[str, float]:
    """Log probabilities of a sentencepiece model's text pieces, by Zipf's law over their rank.

    ``model_file`` defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    total = sum(1 / (i + 1) for i in range(model.vocab_size()))
    return {model.id_to_piece(i): -log((i + 1) * total) for i in range(model.vocab_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


def piece_counts(words: list[str], scores: dict[str, float]) -> list[int]:
    """Tokens of each word's best segmentation; ``words`` must be sorted.

    A character that no piece covers costs one token per UTF-8 byte.
    """
    longest = max(map(len, scores), default=1)
    rare = min(scores.values(), default=0.0) - 1
    # The path from the trie's root to the current node: best score and its token count.
    best, count = [0.0], [0]
    before, out = "", []
    for word in words:
        shared = 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1:], count[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode())
            top, tokens = best[end - 1] + rare * size, count[end - 1] + size
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score > top:
                    top, tokens = best[start] + score, count[start] + 1
            best.append(top)
            count.append(tokens)
        out.append(count[-1])
        before = word
    return out


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """doc_id, n_words and n_tokens of every whole text; null counts as empty, with no tokens.

    Words are runs of characters other than ASCII white space; each starts
    with the pieces' mark of a word's beginning.
    """
    def run(batches):
        for whole in batches:
            for at in range(0, len(whole), SLICE_ROWS):
                batch = whole.slice(at, SLICE_ROWS)
                lists = pc.ascii_split_whitespace(batch.column("text").fill_null(""))
                words = lists.flatten().dictionary_encode()
                text = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
                distinct = [WORD_BEGIN + w if w else "" for w in words.dictionary.to_pylist()]
                order = sorted(range(len(distinct)), key=distinct.__getitem__)
                sizes = np.zeros(len(distinct), np.int64)
                sizes[order] = piece_counts([distinct[k] for k in order], scores)
                index = words.indices.to_numpy()
                total = lambda values: np.bincount(text, values[index], len(batch)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(total((sizes > 0).astype(float))), pa.array(total(sizes.astype(float)))],
                    ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_words bigint, n_tokens bigint")

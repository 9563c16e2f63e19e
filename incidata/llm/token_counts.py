"""Token counts under a unigram model of a given vocabulary.

A text's best segmentation is found word by word.  Distinct words are put in
trie order, so that the forward scores of a shared beginning are computed
once; each word's end stores its token count for all its later uses.
"""

import math
import os

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from incidata.llm.words import slices

#: Marks the space before a word.
SPACE = "▁"
#: Distinct words whose counts a task remembers at a time.
REMEMBERED = 800_000
#: How much worse than the rarest piece an unknown character scores.
UNKNOWN = 10.0


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probability of every piece, by Zipf's law from its place in the vocabulary.

    Control, byte and unknown entries are left out: characters outside the
    vocabulary count as their UTF-8 bytes.
    """
    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


def piece_lengths(scores: dict[str, float]) -> dict[str, list[int]]:
    """Lengths, in ascending order, of the longer pieces that end in the same two characters."""
    found: dict[str, set[int]] = {}
    for piece in scores:
        if len(piece) > 1:
            found.setdefault(piece[-2:], set()).add(len(piece))
    return {ending: sorted(lengths) for ending, lengths in found.items()}


def count_words(words: list[str], scores: dict[str, float], lengths: dict[str, list[int]]) -> list[int]:
    """Tokens in the best segmentation of each word."""
    unknown = min(scores.values(), default=0.0) - UNKNOWN
    best, tokens, counts, path = [0.0], [0], [0] * len(words), ""
    for place in sorted(range(len(words)), key=words.__getitem__):
        word = words[place]
        shared = 0
        for x, y in zip(path, word):
            if x != y:
                break
            shared += 1
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            last = word[end - 1]
            if last in scores:
                top, used = best[end - 1] + scores[last], tokens[end - 1] + 1
            else:
                top, used = best[end - 1] + unknown, tokens[end - 1] + len(last.encode("utf-8", "surrogatepass"))
            for length in lengths.get(word[end - 2:end], ()) if end > 1 else ():
                if length > end:
                    break
                score = scores.get(word[end - length:end])
                if score is not None and best[end - length] + score > top:
                    top, used = best[end - length] + score, tokens[end - length] + 1
            best.append(top)
            tokens.append(used)
        counts[place] = tokens[-1]
        path = word
    return counts


def token_counts(docs: DataFrame, model_file: str | None = None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, words, tokens.

    `model_file` is `piece_bpe_32k.model` in the folder TOKENIZER_DIR unless
    given.  A word is what follows a space, up to the next; the text's start
    counts as a space.  Null and empty texts have no words and no tokens.
    """
    scores = piece_scores(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    lengths = piece_lengths(scores)

    def count(batches):
        known: dict[str, int] = {}
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                texts = [text.split(" ") if text else [] for text in batch.column(1).slice(start, stop - start).to_pylist()]
                if len(known) > REMEMBERED:
                    known.clear()
                new = set().union(*texts).difference(known)
                known.update(zip(new, count_words([SPACE + word for word in new], scores, lengths)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, stop - start),
                        pa.array(map(len, texts), pa.int64()),
                        pa.array((sum(map(known.__getitem__, words)) for words in texts), pa.int64()),
                    ],
                    names=[id, "words", "tokens"])

    return docs.select(id, text).mapInArrow(count, f"`{id}` {docs.schema[id].dataType.simpleString()}, words long, tokens long")

"""Token ids of whole text columns with the ``tokenizers`` library, encoding each distinct word once."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

#: Signs that end a word and are a piece of their own in every pre-tokenizer.
SIGNS = ".,;:!?"
#: Byte-level vocabularies write white space, control and unassigned bytes as characters from 256 on.
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _SHOWN)}
#: The byte that each character of such a vocabulary stands for.
BYTE_OF = {chr(_BYTES.get(byte, byte)): byte for byte in range(256)}

#: Words that a worker takes up before it forgets those that were not met since it last did so.
REMEMBERED = 400_000


def _plain(word: str) -> str:
    """A word at the start of a line, as byte-level models read it."""
    return word if word.isascii() else word.encode().decode("latin-1").translate(_BYTES)


def _spaced(word: str) -> str:
    """A word after a space, as byte-level models read it."""
    return "Ġ" + _plain(word)


def _lowered(word: str) -> str:
    """A word as byte-level models read it that ignore case and white space."""
    return _plain(word.lower())


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names; all executors need it."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def by_words(whole: Callable[[list[str]], list[bytes]], apart: Callable[[list[str]], list[bytes]], remembered: int) -> Callable[[Iterable[str | None]], list[bytes]]:
    """A function from texts to their ids that encodes each distinct word once.

    ``whole`` encodes texts as they stand.  ``apart`` encodes words, each after
    a space or, if it begins with a line break, after nothing.  Texts with a
    space before another one or a line break are encoded whole, and in texts
    with other runs of white space words end at spaces only.
    """
    known: dict[str, bytes] = {}
    earlier: dict[str, bytes] = {}

    def ids(texts: Iterable[str | None]) -> list[bytes]:
        nonlocal known, earlier
        if len(known) > remembered:
            known, earlier = {}, known
        out: list = []
        first, parts, new = [], [], set()
        for text in texts:
            text = text or ""
            if "  " in text or " \n" in text:
                first.append((len(out), text))
                out.append(b"")
                continue
            if "\n" in text and "\n\n" not in text and "\n " not in text:
                text = text.replace("\n", " \n")
            start, *rest = text.split(" ")
            if start:
                first.append((len(out), start))
            parts.append((len(out), rest))
            new.update(rest)
            out.append(b"")
        new = new.difference(known)
        known.update((word, earlier[word]) for word in new if word in earlier)
        words = [word for word in new if word not in known]
        known.update(zip(words, apart(words), strict=True))
        for (i, _), value in zip(first, whole([text for _, text in first]), strict=True):
            out[i] = value
        for i, rest in parts:
            out[i] += b"".join(map(known.__getitem__, rest))
        return out

    return ids


@lru_cache(maxsize=4)
def encoder(path: str, remembered: int = REMEMBERED) -> Callable[[Iterable[str | None]], list[bytes]]:
    """A function from texts to their ids, each text's as little-endian unsigned 32-bit integers.

    For vocabularies that never join characters across a single space or line
    break, which holds for byte-level and word-level pre-tokenizers: a text is
    then the sum of its words, each with the space or line break before it.
    Words of Latin letters go straight to the vocabulary's merges if trial words
    show that this gives the same ids.  No special ids are added, and the names
    of special tokens inside a text are ordinary text.  NULL counts as empty.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores of a worker belong to its other tasks
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode(texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    model = tokenizer.model
    trial = ["the", "Éternité", "straße", "WORDS", "xqzjk"]
    merged = lambda shown: array("I", [token.id for token in model.tokenize(shown)]).tobytes()
    fits = lambda before, shown: [merged(shown(w)) for w in trial] == [x[len(signs[before]) :] for x in encode([before + w for w in trial])]
    signs = dict(zip(["", " ", "\n", *SIGNS], encode(["", "", "\n", *SIGNS]), strict=True))
    after_space = next((f for f in (_spaced, _lowered) if fits(" ", f)), None)
    after_break = next((f for f in (_plain, _lowered) if fits("\n", f)), None)

    def apart(words: list[str]) -> list[bytes]:
        out, others = [b""] * len(words), []
        for i, word in enumerate(words):
            stem, before, shown = (word[1:], "\n", after_break) if word[:1] == "\n" else (word, " ", after_space)
            stem, sign = (stem[:-1], stem[-1]) if stem and stem[-1] in SIGNS else (stem, "")
            if shown and stem.isalpha() and max(stem) < "\u0130":
                out[i] = signs[before] + merged(shown(stem)) + signs[sign]
            else:
                others.append(i)
        values = encode([words[i] if words[i][:1] == "\n" else " " + words[i] for i in others])
        for i, value in zip(others, values, strict=True):
            out[i] = value
        return out

    return by_words(encode, apart, remembered)


@lru_cache(maxsize=4)
def piece_encoder(path: str, remembered: int = REMEMBERED) -> Callable[[Iterable[str | None]], list[bytes]]:
    """As ``encoder`` for a sentencepiece model that puts a space before each text: texts must begin with that space."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    encode = lambda texts: [array("I", x).tobytes() for x in model.encode(texts, num_threads=1)]
    whole = lambda texts: encode([text[1:] for text in texts])
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any("\u2581" in piece.lstrip("\u2581") or "\n" in piece for piece in pieces):  # pieces may cross words
        return lambda texts: whole([text or "" for text in texts])
    space = array("I", [model.piece_to_id("\u2581")]).tobytes()

    def apart(words: list[str]) -> list[bytes]:
        # before a line break and at the end of a text the added space is an id of its own
        return [value[4:] if word[:1] == "\n" else value or space for word, value in zip(words, encode(words), strict=True)]

    return by_words(whole, apart, remembered)

"""Splitting texts into pre-tokens for a word-level BPE vocabulary.

The vocabulary file (``tokenizers`` JSON) lower-cases a text, drops white
space and splits it into letter runs, single digits and symbol runs; every
such pre-token is then merged on its own. A word between white space
therefore always gives the same ids, and a table from word to result replaces
almost all merging. Words are split here if normalising leaves their characters as
they are but for case; a word with any other character, such as a combining accent,
or with a special token's string is encoded by the library.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from tokenizers import Tokenizer

# Letters of Latin, Cyrillic, Chinese, Japanese and Korean, and digits, as the vocabulary's split pattern has them.
LATIN = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff"
LETTERS = LATIN + r"Ā-ſЀ-ҁҊ-ԯぁ-ゖァ-ヺ一-龥가-힣"
DIGITS = r"0-9\xb2\xb3\xb9\xbc-\xbe"
# Quotes, dashes, dots and currency signs.
SYMBOLS = r"‐-‧‰-⁞₠-₿、-〃〈-】"


def split_pattern(letters: str) -> re.Pattern:
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{DIGITS}]|[^\t-\r \x85\xa0{letters}{DIGITS}]+")


PRE_TOKENS, LATIN_PRE_TOKENS = split_pattern(LETTERS), split_pattern(LATIN)
SPLIT_HERE = re.compile(rf"(?:(?!<\|)[\x00-\xff{LETTERS}{SYMBOLS}])+")
WORDS = re.compile(r"[^\t-\r ]+")
# Entries of a word table; beyond it, words are merged each time they occur. So are
# long ones, as a text without blanks is one word and seldom comes again.
TABLE_SIZE = 1_000_000
LONGEST_WORD = 32


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordTable(dict):
    """Word between white space -> ``convert(ids)``, worked out when first met.

    Inside a word, pre-tokens that are proven to encode alone as one token are
    looked up in ``alone``; only the others are merged.
    """

    def __init__(self, vocabulary: str, alone: dict[str, int], convert: Callable[[list[int]], object]):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.alone = alone
        self.convert = convert
        self.letters = byte_letters()

    def merged(self, pre_token: str) -> list[int]:
        if pre_token.isascii() and pre_token.isprintable():  # these characters stand for themselves
            spelled = pre_token
        else:
            spelled = "".join([self.letters[b] for b in pre_token.encode()])
        return [t.id for t in self.model.tokenize(spelled)]

    def ids_of(self, word: bytes | str) -> list[int]:
        if isinstance(word, bytes):  # within Latin-1, where a smaller pattern does
            text = word.decode("latin-1").lower()
            parts = [text] if word.isalpha() else LATIN_PRE_TOKENS.findall(text)
        elif SPLIT_HERE.fullmatch(word):
            parts = PRE_TOKENS.findall(word.lower())
        else:
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        ids: list[int] = []
        for pre_token in parts:
            token = self.alone.get(pre_token)
            ids += self.merged(pre_token) if token is None else [token]
        return ids

    def __missing__(self, word: bytes | str) -> object:
        value = self.convert(self.ids_of(word))
        if len(word) <= LONGEST_WORD and len(self) < TABLE_SIZE:
            self[word] = value
        return value

    def values_of(self, text: str) -> list:
        """``convert(ids)`` of each word of ``text``."""
        if "<|" not in text:  # special tokens are found before letters lose their case
            try:
                return list(map(self.__getitem__, text.encode("latin-1").lower().split()))
            except UnicodeEncodeError:
                pass
        return list(map(self.__getitem__, WORDS.findall(text)))


_kept: dict[str, WordTable] = {}


def kept_table(job: str, make: Callable[[], WordTable]) -> WordTable:
    """The word table of ``job`` in this process, made when first asked for.

    A Python worker runs one task after another; so the words of earlier tasks need not
    be merged again. Only the latest job's table is kept.
    """
    if job not in _kept:
        _kept.clear()
        _kept[job] = make()
    return _kept[job]


def single_token_words(vocabulary: str) -> dict[str, int]:
    """The vocabulary strings that, as a whole pre-token, encode to one token.

    Every word-final string is put through the merges once; a string whose
    merges end elsewhere, or which the split would cut, is left out.
    """
    tokenizer = Tokenizer.from_str(vocabulary)
    value_of = {letter: b for b, letter in enumerate(byte_letters())}
    alone = {}
    for entry, token in tokenizer.get_vocab(with_added_tokens=False).items():
        if not entry.endswith("</w>"):
            continue
        spelled = entry.removesuffix("</w>")
        if [t.id for t in tokenizer.model.tokenize(spelled)] != [token]:
            continue
        try:
            word = bytes(value_of[c] for c in spelled).decode()
        except UnicodeDecodeError:
            continue
        if PRE_TOKENS.findall(word) == [word] and word == word.lower():
            alone[word] = token
    return alone

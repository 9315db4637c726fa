"""Document fingerprints from closed syncmers (Edgar, 2021), using built-in Spark functions.

A text is a sequence of symbols. A k-mer (k consecutive symbols) is a *closed syncmer* if its
minimum-hash s-mer (s consecutive symbols) is at its start or end. This depends only on the k-mer,
so a passage has the same anchors wherever it occurs, and any shared passage of 2k - s - 1 symbols
contains a shared anchor. About 2 in k - s + 1 k-mers are selected.

Words are too coarse for short texts, and for base64 or minified code, where one word is a whole
passage. These texts also get character-level syncmers.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    concat,
    concat_ws,
    exists,
    expr,
    flatten,
    forall,
    get,
    greatest,
    least,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from forecourt.llm.tasks import sanitize_text

# Scripts written without spaces: Thai, Lao, Chinese and Japanese.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"
_WORD_CHAR_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]"
WORD_PATTERN = rf"{_WORD_CHAR_PATTERN}+|[{_UNSPACED_SCRIPT_RANGES}]"
CHARACTER_PATTERN = r"(?s)."

_LONG_WORD_LENGTH = 32
_LONG_WORD_PATTERN = (
    rf"{_WORD_CHAR_PATTERN}{{{_LONG_WORD_LENGTH}}}{_WORD_CHAR_PATTERN}*"
)
_LONG_WORD_START_PATTERN = (
    rf"(?<=[\s{_UNSPACED_SCRIPT_RANGES}])(?={_LONG_WORD_PATTERN})"
)
_HASH_BITS = 32
_BINARY_SEARCH_STEPS = f"array{tuple(1 << bit for bit in reversed(range(30)))}"


@dataclass(frozen=True)
class Scheme:
    """Syncmer parameters: the k-mer length, the s-mer length and the regex for one symbol.

    Each ``finer`` scheme adds a level of anchors to texts that are too short for the previous
    scheme. The first also covers every word of 32 or more characters, regardless of text length.
    """

    k: int = 5
    s: int = 2
    symbol: str = WORD_PATTERN
    finer: tuple["Scheme", ...] = ()

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must be at least 1 and less than k.")
        if any(
            scheme.symbol != CHARACTER_PATTERN or scheme.finer for scheme in self.finer
        ):
            raise ValueError("Finer schemes must be plain schemes of characters.")
        if self.finer and self.symbol != WORD_PATTERN:
            raise ValueError("Only a scheme of words can have finer ones.")


MULTILEVEL_SCHEME = Scheme(
    finer=(Scheme(8, 4, CHARACTER_PATTERN), Scheme(2, 1, CHARACTER_PATTERN))
)


def with_anchors(
    df: DataFrame,
    text_col: str = "text",
    output_col: str = "anchors",
    scheme: Scheme = MULTILEVEL_SCHEME,
) -> DataFrame:
    """Add the full text's fingerprint: an array of (position, hash) anchors sorted by position.

    Positions are zero-based symbol offsets. If s-mers tie, one minimum at either end is enough. A
    text with no syncmers, such as a null, empty or very short one, gets a single anchor hashed from
    all its symbols, so identical texts always match. An existing ``output_col`` is replaced. Rows,
    including duplicates, are processed independently with no shuffle. Empty input returns no rows.

    With finer schemes, anchors also have a ``level`` and are sorted by it first. Level 0 is as
    described above; at higher levels, positions are character offsets into the text.
    """
    return df.withColumn(
        output_col,
        _let(sanitize_text(text_col), lambda text: _compute_fingerprint(text, scheme)),
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' anchors, ignoring positions."""

    def compute_similarity(sets: Column) -> Column:
        intersection_size = size(array_intersect(sets[0], sets[1]))
        return _let(
            intersection_size, lambda n: n / (size(sets[0]) + size(sets[1]) - n)
        )

    return _let(
        array(array_distinct(left["hash"]), array_distinct(right["hash"])),
        compute_similarity,
    )


def find_shared_passages(
    left: Column, right: Column, scheme: Scheme = MULTILEVEL_SCHEME
) -> Column:
    """Find the passages (left_start, right_start, length) two texts share, by positional matching.

    Every occurrence of a shared anchor is covered by a passage, which extends as far as the anchors
    match. Repeated anchors are paired in order rather than as a cross product, wrapping around on
    the side with fewer occurrences. Lengths are in symbols. With finer schemes, passages are found
    separately for each ``level``, and those above level 0 are measured in characters.
    """

    def find_passages(left_anchors: Column, right_anchors: Column, k: Column) -> Column:
        return _let(
            array(left_anchors, right_anchors),
            lambda sides: _chain_matches(sides[0], sides[1], k),
        )

    def find_level_passages(k: Column, level: Column) -> Column:
        sides = (
            F.filter(side, lambda anchor: anchor["level"] == level)
            for side in (left, right)
        )
        return find_passages(*sides, k)

    if not scheme.finer:
        return find_passages(left, right, lit(scheme.k))
    return _flatten_levels(
        transform(
            lit([level_scheme.k for level_scheme in (scheme, *scheme.finer)]),
            find_level_passages,
        )
    )


def format_fingerprint(anchors: Column, scheme: Scheme = MULTILEVEL_SCHEME) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` entries with hexadecimal hashes.

    Positions at finer levels are character offsets and are prefixed with ``c``.
    """

    def format_anchor(anchor: Column) -> Column:
        entry = concat_ws(":", anchor.position, F.hex(anchor.hash))
        if not scheme.finer:
            return entry
        return when(anchor.level > 0, concat(lit("c"), entry)).otherwise(entry)

    return array_join(transform(anchors, format_anchor), " ")


def _compute_fingerprint(text: Column, scheme: Scheme) -> Column:
    def build_anchors(words: Column, symbol_hashes: Column) -> Column:
        text_hash = aggregate(
            symbol_hashes, expr("0L"), lambda acc, x: xxhash64(acc, x)
        )
        fallback = array(_make_anchor(lit(0), text_hash))
        base_anchors = _let(
            _select_syncmers(symbol_hashes, scheme),
            lambda syncmers: when(size(syncmers) > 0, syncmers).otherwise(fallback),
        )
        if not scheme.finer:
            return base_anchors
        first_fine_level, *finer_levels = (
            _short_text_anchors(
                text, F.length(text) if level else size(symbol_hashes), coarse, fine
            )
            for level, (coarse, fine) in enumerate(pairwise([scheme, *scheme.finer]))
        )
        char_anchors = _deduplicate_array(
            concat(first_fine_level, _long_word_anchors(text, words, scheme.finer[0]))
        )
        return _flatten_levels(array(base_anchors, char_anchors, *finer_levels))

    return _let(
        _extract_symbols(text, scheme),
        lambda words: _let(
            _hash_symbols(words), lambda hashes: build_anchors(words, hashes)
        ),
    )


def _short_text_anchors(
    text: Column, num_symbols: Column, coarse: Scheme, fine: Scheme
) -> Column:
    """Return the fine-level anchors for a text with ``num_symbols`` coarse symbols.

    All are kept while changing one symbol could remove every coarse anchor. From that length to
    twice that length they are progressively downsampled by hash, because a hard cutoff would make
    near duplicates look dissimilar.
    """
    sample_rate = 2 - num_symbols / (2 * (2 * coarse.k - coarse.s - 1))
    sampled = F.filter(
        _text_to_syncmers(text, fine),
        lambda anchor: anchor["hash"] < sample_rate * (1 << _HASH_BITS),
    )
    return when(sample_rate > 0, sampled).otherwise(array())


def _long_word_anchors(text: Column, words: Column, fine: Scheme) -> Column:
    """Return the fine-level anchors inside long words, positioned relative to the full text."""

    def extract_part_anchors(part: Column, start: Column) -> Column:
        syncmers = _text_to_syncmers(
            regexp_extract(part, f"^{_LONG_WORD_PATTERN}", 0), fine
        )
        return transform(
            syncmers,
            lambda anchor: anchor.withField("position", anchor["position"] + start),
        )

    def extract_anchors(parts: Column) -> Column:
        # A running total would copy its array for every part; indexing the characters is linear.
        char_offsets = flatten(
            transform(parts, lambda part: _index_range(F.length(part)))
        )
        starts = _let(
            char_offsets,
            lambda offsets: F.filter(
                _index_range(size(offsets)), lambda i: offsets[i] == 0
            ),
        )
        return flatten(zip_with(parts, starts, extract_part_anchors))

    anchors = _let(split(text, _LONG_WORD_START_PATTERN), extract_anchors)
    # The regex search costs more than everything else combined, and few texts need it.
    may_have_long_words = exists(
        words, lambda word: octet_length(word) >= _LONG_WORD_LENGTH
    )
    return when(may_have_long_words, anchors).otherwise(array())


def _extract_symbols(text: Column, scheme: Scheme) -> Column:
    return regexp_extract_all(text, lit(scheme.symbol), 0)


def _hash_symbols(symbols: Column) -> Column:
    return transform(symbols, lambda symbol: xxhash64(symbol))


def _text_to_syncmers(text: Column, scheme: Scheme) -> Column:
    return _let(
        _hash_symbols(_extract_symbols(text, scheme)),
        lambda hashes: _select_syncmers(hashes, scheme),
    )


def _select_syncmers(symbol_hashes: Column, scheme: Scheme) -> Column:
    k, s = scheme.k, scheme.s

    def get_ngram_starts(length: int) -> Column:
        return _index_range(size(symbol_hashes) - length + 1)

    def hash_ngram(start: Column, length: int) -> Column:
        return xxhash64(*_slice_elements(symbol_hashes, start, length))

    def find_syncmer_starts(smer_hashes: Column) -> Column:
        def is_closed(start: Column) -> Column:
            first, *middle, last = _slice_elements(smer_hashes, start, k - s + 1)
            if not middle:
                return lit(True)
            return least(first, last) <= (least(*middle) if middle[1:] else middle[0])

        return F.filter(get_ngram_starts(k), is_closed)

    syncmer_starts = _let(
        transform(get_ngram_starts(s), lambda start: hash_ngram(start, s)),
        find_syncmer_starts,
    )
    return transform(
        syncmer_starts, lambda start: _make_anchor(start, hash_ngram(start, k))
    )


def _make_anchor(position: Column, digest: Column) -> Column:
    truncated_hash = shiftrightunsigned(digest, 64 - _HASH_BITS)
    return struct(position.alias("position"), truncated_hash.alias("hash"))


def _deduplicate_array(values: Column) -> Column:
    """Sort and deduplicate an array. Avoids ``array_distinct``, which is quadratic on structs."""
    return _let(
        sort_array(values),
        lambda ordered: F.filter(
            ordered, lambda x, i: (i == 0) | (x != ordered[i - 1])
        ),
    )


def _flatten_levels(levels: Column) -> Column:
    """Flatten per-level arrays of structs into one array, adding a ``level`` field to each."""

    def add_level(structs: Column, level: Column) -> Column:
        return transform(structs, lambda x: x.withField("level", level))

    return flatten(transform(levels, add_level))


def _chain_matches(left: Column, right: Column, k: Column) -> Column:
    """Chain matches with the same shift, bridging and extending over repeats paired elsewhere."""

    def matches_at(match: Column, direction: int, distance: Column) -> Column:
        i = match["left"] + direction * distance
        left_anchor = get(left, i)
        right_anchor = get(right, match["right"] + direction * distance)
        same_shift = (
            right_anchor["position"] - left_anchor["position"] == match["shift"]
        )
        is_adjacent = (
            F.abs(left_anchor["position"] - get(left, i - direction)["position"]) <= k
        )
        return left_anchor["hash"].eqNullSafe(right_anchor["hash"]) & coalesce(
            same_shift & is_adjacent, lit(False)
        )

    def matches_range(
        match: Column, direction: int, near: Column, far: Column
    ) -> Column:
        all_match = forall(
            sequence(near, far), lambda distance: matches_at(match, direction, distance)
        )
        return matches_at(match, direction, far) & ((near == far) | all_match)

    def extend_match(match: Column, direction: int) -> Column:
        def advance(acc: Column, step: Column) -> Column:
            return when(
                matches_range(match, direction, acc + 1, acc + step), acc + step
            ).otherwise(acc)

        max_distance = aggregate(expr(_BINARY_SEARCH_STEPS), lit(0), advance)
        extension = when(matches_at(match, direction, lit(1)), max_distance).otherwise(
            0
        )
        return left[match["left"] + direction * extension]["position"]

    def build_passage(first: Column, last: Column) -> Column:
        return _let(
            extend_match(first, -1),
            lambda start: struct(
                start.alias("left_start"),
                (start + first["shift"]).alias("right_start"),
                (extend_match(last, 1) - start + k).alias("length"),
            ),
        )

    def merge_matches(matches: Column) -> Column:
        def continues_chain(previous: Column, match: Column) -> Column:
            is_contiguous = matches_range(
                previous, 1, lit(1), match["left"] - previous["left"]
            )
            return (previous["shift"] == match["shift"]) & is_contiguous

        return transform(
            _group_consecutive(matches, continues_chain),
            lambda chain: build_passage(
                matches[chain["start"]], matches[chain["end"] - 1]
            ),
        )

    return sort_array(_let(sort_array(_match_anchors(left, right)), merge_matches))


def _match_anchors(left: Column, right: Column) -> Column:
    """Pair each anchor whose hash occurs on both sides, as (shift, left index, right index)."""

    def tag_anchors(anchors: Column, side: int) -> Column:
        tag = lit(side).alias("side")
        return transform(
            anchors,
            lambda anchor, i: struct(
                anchor["hash"].alias("hash"), tag, i.alias("index")
            ),
        )

    def is_duplicate(previous: Column, current: Column) -> Column:
        return (previous["hash"] == current["hash"]) & (
            previous["side"] == current["side"]
        )

    def pair_groups(merged: Column, groups: Column) -> Column:
        def is_shared(group_index: Column) -> Column:
            boundary = groups[group_index]["end"]
            return merged[boundary - 1]["hash"] == merged[boundary]["hash"]

        def pair_round_robin(group_index: Column) -> Column:
            sides = [
                (side["start"], side["end"] - side["start"])
                for side in _slice_elements(groups, group_index, 2)
            ]

            def build_match(i: Column) -> Column:
                left_index, right_index = (
                    merged[start + i % count]["index"] for start, count in sides
                )
                shift = right[right_index]["position"] - left[left_index]["position"]
                return struct(
                    shift.alias("shift"),
                    left_index.alias("left"),
                    right_index.alias("right"),
                )

            return transform(
                _index_range(greatest(*(count for _, count in sides))), build_match
            )

        return flatten(
            transform(
                F.filter(_index_range(size(groups) - 1), is_shared), pair_round_robin
            )
        )

    return _let(
        sort_array(concat(tag_anchors(left, 0), tag_anchors(right, 1))),
        lambda merged: _let(
            _group_consecutive(merged, is_duplicate),
            lambda groups: pair_groups(merged, groups),
        ),
    )


def _group_consecutive(
    values: Column, same_group: Callable[[Column, Column], Column]
) -> Column:
    """Return the (start, end) of each run in which adjacent values satisfy ``same_group``."""

    def is_boundary(i: Column) -> Column:
        return (i == 0) | (i == size(values)) | ~same_group(values[i - 1], values[i])

    def to_ranges(boundaries: Column) -> Column:
        return transform(
            _index_range(size(boundaries) - 1),
            lambda i: struct(
                boundaries[i].alias("start"), boundaries[i + 1].alias("end")
            ),
        )

    return _let(F.filter(_index_range(size(values) + 1), is_boundary), to_ranges)


def _index_range(count: Column) -> Column:
    empty_array = array().cast("array<int>")
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(empty_array)


def _slice_elements(values: Column, start: Column, length: int) -> list[Column]:
    return [values[start], *(values[start + offset] for offset in range(1, length))]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Used directly in a lambda, it would run per element."""
    return transform(array(value), lambda bound: body(bound))[0]

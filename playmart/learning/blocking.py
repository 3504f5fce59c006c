"""Blocking for record linkage: find candidate songs for a noisy play without comparing all of an artist's songs.

Plays and songs are represented by *terms*: lead artist tokens, title tokens and duration. Each song
has three blocking keys, one for each pair of its rarest artist token, rarest title token and duration.
A play probes the blocks whose terms it contains, allowing for a typo or a difference of a few seconds,
so a match is still found when any one of the three is missing or wrong.

A noisy play is paired with every song in its blocks, regardless of block size. A *clean* play, whose
normalized artist and title match a catalogue entry of similar duration, contains every term of its song.
Oversized blocks are split on additional terms only for clean plays, where this cannot lose the true match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    col,
    collect_list,
    collect_set,
    concat,
    create_map,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from playmart.learning import names
from playmart.operators.frames import union_distinct
from playmart.operators.joins import lookup_join, measured, shuffle_join
from playmart.storage.scratch import materialize

_DURATION_TOLERANCE_SECONDS = 2


def generate_candidate_pairs(
    plays: DataFrame, catalog: DataFrame, max_block_size: int = 16
) -> DataFrame:
    """Return the distinct pairs of play ``form_no`` and catalogue ``entry_no`` that share a block.

    Both inputs must have ``lead``, ``main``, ``words`` and ``seconds``. Blocks with more than ``max_block_size``
    songs are split for clean plays; the limit does not affect the candidates of other plays.
    """
    catalog_tokens = _words(catalog, "entry_no")
    vocabulary = materialize(catalog_tokens.groupBy("part", "word").count())
    catalog_blocks = materialize(
        _build_initial_blocks(
            shuffle_join(catalog_tokens, vocabulary, ["part", "word"])
        )
    )
    play_terms = materialize(
        _find_candidate_terms(_words(plays, "form_no"), vocabulary)
    )
    combined_terms = play_terms.select(
        "form_no", concat("artist", "title", "lengths").alias("terms")
    )
    clean_plays = materialize(_find_normalized_matches(plays, catalog))
    probes, noisy_probes = (
        _build_initial_probes(shuffle_join(play_terms, clean_plays, ["form_no"], how))
        for how in ("semi", "anti")
    )

    pairs = [
        shuffle_join(noisy_probes, catalog_blocks, ["block"]).select(
            "form_no", "entry_no"
        )
    ]
    while True:
        probes = materialize(shuffle_join(probes, catalog_blocks, ["block"], "semi"))
        is_splittable = array_size("further") > 0
        block_sizes = catalog_blocks.filter(is_splittable).groupBy("block").count()
        oversized_blocks = measured(block_sizes.filter(col("count") > max_block_size))
        flagged_blocks = lookup_join(
            catalog_blocks, oversized_blocks, ["block"], "left"
        )
        needs_split = is_splittable & isnotnull("count")
        pairs.append(
            shuffle_join(probes, flagged_blocks.filter(~needs_split), ["block"]).select(
                "form_no", "entry_no"
            )
        )
        if oversized_blocks.isEmpty():
            return union_distinct(pairs)
        remaining_terms = F.slice("further", 2, array_size("further")).alias("further")
        catalog_blocks = flagged_blocks.filter(needs_split).select(
            "entry_no",
            xxhash64("block", col("further")[0]).alias("block"),
            remaining_terms,
        )
        catalog_blocks = materialize(catalog_blocks)
        probes_with_terms = shuffle_join(
            lookup_join(probes, oversized_blocks, ["block"], "semi"),
            combined_terms,
            ["form_no"],
        )
        sub_block_key = explode(
            transform("terms", lambda term: xxhash64("block", term))
        )
        probes = probes_with_terms.select("form_no", sub_block_key.alias("block"))


def _find_normalized_matches(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the ``form_no`` of plays matching the catalogue on normalized artist, title and approximate duration."""
    keyed_plays = plays.withColumn(
        "length", explode(_nearby_duration_terms(col("seconds")))
    )
    keyed_catalog = catalog.withColumn("length", _duration_term(col("seconds")))
    return shuffle_join(
        keyed_plays, keyed_catalog, ["lead", "main", "words", "length"], "semi"
    ).select("form_no")


def _words(df: DataFrame, id_column: str) -> DataFrame:
    """Tokenize each artist and title into one row per distinct ``part`` and ``word``.

    ``noted`` flags title tokens that appear only in a version annotation.
    """
    parts = explode(create_map(lit("artist"), "lead", lit("title"), "words")).alias(
        "part", "text"
    )
    exploded = df.select(id_column, "seconds", "main", parts)
    tokens = exploded.withColumn("word", explode(array_distinct(split("text", " "))))
    is_version_token = (col("part") == "title") & ~array_contains(
        split("main", " "), col("word")
    )
    return tokens.select(
        id_column, "seconds", "part", "word", is_version_token.alias("noted")
    )


def _build_initial_blocks(tokens: DataFrame) -> DataFrame:
    """Build three blocking keys per song. ``further`` holds the remaining terms for splitting, rarest first."""
    rarity_key = struct(
        "noted", "count", -length("word"), xxhash64("part", "word").alias("term")
    )
    songs = tokens.groupBy(
        "entry_no", _duration_term(col("seconds")).alias("length")
    ).agg(
        *(
            F.min(when(col("part") == part, rarity_key))["term"].alias(part)
            for part in ("artist", "title")
        ),
        sort_array(collect_list(rarity_key))["term"].alias("terms"),
    )
    blocks = (
        struct(
            xxhash64(*key_columns).alias("block"),
            array_except(
                array_append("terms", col("length")), array(*key_columns)
            ).alias("further"),
        )
        for key_columns in (
            ("artist", "title"),
            ("artist", "length"),
            ("title", "length"),
        )
    )
    return songs.select("entry_no", inline(array(*blocks)))


def _find_candidate_terms(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Fuzzy-match each play's tokens to catalogue ``artist`` and ``title`` terms, and add its duration terms."""
    # Numeric tokens get no deletion variants: a one-digit difference is a different number, not a typo.
    word = col("word")
    variants = when(word.rlike(r"\A\d*\z"), array(word)).otherwise(
        names.single_deletion_variants(word)
    )
    catalog_variants = vocabulary.select(
        "part", explode(variants).alias("form"), xxhash64("part", "word").alias("term")
    )
    play_variants = (
        tokens.select("part", "word").distinct().withColumn("form", explode(variants))
    )
    token_matches = (
        shuffle_join(play_variants, catalog_variants, ["part", "form"])
        .drop("form")
        .distinct()
    )

    play_terms = (
        shuffle_join(tokens, token_matches, ["part", "word"])
        .groupBy("form_no", "seconds")
        .agg(
            *(
                collect_set(when(col("part") == part, col("term"))).alias(part)
                for part in ("artist", "title")
            )
        )
    )
    return play_terms.withColumn("lengths", _nearby_duration_terms(col("seconds")))


def _build_initial_probes(play_terms: DataFrame) -> DataFrame:
    """Generate each play's blocking keys from its artist-title, artist-duration and title-duration term pairs."""
    with_first_term = play_terms.withColumn("first", explode(concat("artist", "title")))
    title_terms = when(array_contains("artist", col("first")), col("title")).otherwise(
        array()
    )
    term_pairs = with_first_term.withColumn(
        "second", explode(concat(title_terms, "lengths"))
    )
    return term_pairs.select("form_no", xxhash64("first", "second").alias("block"))


def _nearby_duration_terms(seconds: Column) -> Column:
    offsets = range(-_DURATION_TOLERANCE_SECONDS, _DURATION_TOLERANCE_SECONDS + 1)
    return array_distinct(
        array(*(_duration_term(seconds.cast("long") + offset) for offset in offsets))
    )


def _duration_term(seconds: Column) -> Column:
    return xxhash64(lit("length"), seconds.cast("long"))

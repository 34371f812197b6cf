"""The master table: one person and one sighting per row, real or synthesized for load tests."""

import string
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    lpad,
    pmod,
    split,
    substr,
    xxhash64,
)

from milepost.functions.numbers import floor_divide
from milepost.schemas import REGISTRY_FIELDS, SIGHTING_FIELDS

MIN_SPEED, MAX_SPEED = 60, 110

# Synthetic names consist of two consonant-vowel syllables and one of these suffixes.
_CONSONANTS, _VOWELS = "bdfghklmnprstvwz", "aeiou"
_FIRST_NAME_SUFFIXES = ("l", "n", "na", "ra", "s")
_LAST_NAME_SUFFIXES = ("berg", "ley", "man", "son", "well")
_STREET_SUFFIXES = (" Avenue", " Lane", " Road", " Street")
_CITY_SUFFIXES = ("burg", "field", "port", "ton", "ville")
_STATE_SUFFIXES = ("land", "nia", "shire")
_STATES, _CITIES = 50, 2000

# Plates have five letters and five digits. The stride is coprime with the number of possible
# plates, so stepping by it generates every plate exactly once per cycle.
_PLATE_LETTERS, _PLATE_DIGITS = 5, 5
_NUM_POSSIBLE_PLATES = 26**_PLATE_LETTERS * 10**_PLATE_DIGITS
_PLATE_STRIDE = 734_309_421_103

_ROWS_PER_TASK = 2_000_000


def split_master(master_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the master table into registry and sightings, each with one row per master row."""
    registry_df = master_df.withColumnRenamed("phonenumber", "myphone").select(
        *REGISTRY_FIELDS
    )
    sightings_df = master_df.select(
        *[col(name).cast("string") for name in SIGHTING_FIELDS]
    )
    return registry_df, sightings_df


def synthesize_master(spark: SparkSession, num_rows: int, seed: int = 0) -> DataFrame:
    """Generate a synthetic master table with unique plates and a one-based ``row_no``.

    Values are derived by hashing the seed and row number, so the output is the same on any cluster.
    """
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    person_rng = _HashRandom(seed, col("row_no"))
    city_rng = _HashRandom(seed, col("city_no"))
    state_rng = _HashRandom(seed, col("city_no") % _STATES)

    df = spark.range(1, num_rows + 1, numPartitions=num_partitions).toDF("row_no")
    df = df.withColumn("city_no", person_rng.between("city", 1, _CITIES)).withColumns(
        {
            "first_name": person_rng.name("given name", _FIRST_NAME_SUFFIXES),
            "last_name": person_rng.name("family name", _LAST_NAME_SUFFIXES),
            "city": city_rng.name("city name", _CITY_SUFFIXES),
            "state": state_rng.name("state name", _STATE_SUFFIXES),
            "plate_no": _generate_plate_number(seed),
        }
    )
    email_username = lower(concat_ws(".", "first_name", "last_name", "row_no"))
    street_line = concat_ws(
        " ",
        person_rng.between("house", 1, 9999),
        person_rng.name("street", _STREET_SUFFIXES),
    )
    city_line = concat(
        "city", lit(", "), "state", lit(" "), city_rng.between("zip", 10_000, 99_999)
    )
    return df.select(
        "row_no",
        "first_name",
        "last_name",
        _format_plate(col("plate_no")).alias("licenseplate"),
        concat(email_username, lit("@mail.example")).alias("email"),
        concat_ws("\n", street_line, city_line).alias("address"),
        person_rng.between("phone", 2 * 10**9, 10**10 - 1)
        .cast("string")
        .alias("phonenumber"),
        person_rng.degrees("longitude", 180).alias("longitude"),
        person_rng.degrees("latitude", 90).alias("latitude"),
        "city",
        "state",
        person_rng.between("speed", MIN_SPEED, MAX_SPEED).cast("int").alias("speed"),
    )


class _HashRandom:
    """Deterministic pseudorandom values for a key column; each salt gives an independent draw."""

    def __init__(self, seed: int, key_col: Column):
        self._seed = lit(seed).cast("bigint")
        self._subject = key_col

    def between(self, salt: str, low: int, high: int) -> Column:
        hash_value = xxhash64(self._seed, lit(salt), self._subject)
        return pmod(hash_value, lit(high - low + 1)) + low

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        options_array = split(lit("|".join(options)), r"\|")
        return get(options_array, self.between(salt, 0, len(options) - 1).cast("int"))

    def name(self, salt: str, suffixes: Sequence[str]) -> Column:
        syllables = [
            consonant + vowel for consonant in _CONSONANTS for vowel in _VOWELS
        ]
        parts = ([syllable.capitalize() for syllable in syllables], syllables, suffixes)
        return concat(
            *[self.choice(f"{salt} {n}", part) for n, part in enumerate(parts)]
        )

    def degrees(self, salt: str, max_degrees: int) -> Column:
        microdegrees = self.between(salt, -max_degrees * 10**6, max_degrees * 10**6)
        return (microdegrees * Decimal("0.000001")).cast("decimal(9,6)")


def _generate_plate_number(seed: int) -> Column:
    start = _HashRandom(seed, lit(0)).between(
        "first plate", 0, _NUM_POSSIBLE_PLATES - 1
    )
    position = start + col("row_no").cast("decimal(20,0)") * _PLATE_STRIDE
    return (position % _NUM_POSSIBLE_PLATES).cast("bigint")


def _format_plate(plate_no: Column) -> Column:
    def get_letter(position: int) -> Column:
        index = floor_divide(plate_no, 10**_PLATE_DIGITS * 26**position) % 26
        return substr(lit(string.ascii_uppercase), (index + 1).cast("int"), lit(1))

    digits = lpad((plate_no % 10**_PLATE_DIGITS).cast("string"), _PLATE_DIGITS, "0")
    return concat(*map(get_letter, range(_PLATE_LETTERS)), lit("-"), digits)

"""Record linkage of catalogue rows that are editions of one work.

Titles and authors are brought to a common form, and books equal in both form one work.  An
initial stands for a first name when the title and surname leave only one.  Between works
that are left, misspellings are looked for only within blocks: the same title and first
name, or the same author and the start of the title.  A book without a title or an author
is linked to none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.components import connected_components
from ratewise.operators.stored import stored

# What publishers add to a title without making it another work.
EDITION_NOTES = (
    r"(large print|paperback|hardcover|illustrated|unabridged|abridged|reprint|reissue"
    r"|([a-z0-9]+ )*edition|a novel|a memoir|a mystery|a thriller|a love story|poems|stories)"
)
# One misspelled character is allowed for so many characters of a title.
CHARACTERS_PER_SLIP = 10


def _plain(text: Column) -> Column:
    """Lower case, with every run of other characters than letters and digits as one space."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))


def title_key(title: Column) -> Column:
    """A title without case, punctuation, leading article and edition notes; volume numbers stay."""
    bare = F.regexp_replace(F.lower(F.trim(title)), rf"\s*(\(\s*{EDITION_NOTES}\s*\)|:\s*{EDITION_NOTES}\s*$)", "")
    return F.regexp_replace(_plain(bare), r"^(the|an?) (?=.)", "")


def surname(author: Column) -> Column:
    """The last name of 'First Last', 'F. Last' or 'LAST, First'."""
    before = F.when(F.contains(author, F.lit(",")), F.substring_index(author, ",", 1)).otherwise(F.substring_index(F.trim(author), " ", -1))
    return _plain(before)


def first_name(author: Column) -> Column:
    """All names before the last one, or just an initial; empty for a single name."""
    before = F.regexp_replace(F.trim(author), r"\S+$", "")
    return _plain(F.when(F.contains(author, F.lit(",")), F.substring_index(author, ",", -1)).otherwise(before))


def _numbers(title: str) -> Column:
    """The numbers in a title: volumes of a series differ in nothing else."""
    return F.regexp_extract_all(title, F.lit(r"(\d+)"), 1)


def misspelled_works(works: DataFrame) -> DataFrame:
    """Links (a, b) between ``works`` (id, title, surname, initial) that differ by a slip."""
    a, b = (works.select(*(F.col(c).alias(f"{c}_{side}") for c in ("id", "title", "surname", "first"))) for side in "ab")
    one_slip = F.levenshtein("surname_a", "surname_b", 1) == 1
    names = a.join(
        b, (F.col("title_a") == F.col("title_b")) & (F.col("first_a") == F.col("first_b"))
        & (F.substring("surname_a", 1, 1) == F.substring("surname_b", 1, 1)),
    ).where((F.col("id_a") < F.col("id_b")) & (F.least(F.length("surname_a"), F.length("surname_b")) >= 5) & one_slip)
    slips = F.levenshtein("title_a", "title_b")
    allowed = F.floor(F.least(F.length("title_a"), F.length("title_b")) / CHARACTERS_PER_SLIP)
    titles = a.join(
        b, (F.col("surname_a") == F.col("surname_b")) & (F.col("first_a") == F.col("first_b"))
        & (F.substring("title_a", 1, 3) == F.substring("title_b", 1, 3)),
    ).where((F.col("id_a") < F.col("id_b")) & (slips <= allowed) & (_numbers("title_a") == _numbers("title_b")))
    return names.union(titles).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def link_editions(books: DataFrame) -> DataFrame:
    """(isbn, work_id) for every row of ``books`` (isbn, book_title, book_author), isbns distinct."""
    keyed = books.select(
        "isbn", title_key(F.col("book_title")).alias("title"), surname(F.col("book_author")).alias("surname"),
        first_name(F.col("book_author")).alias("first"),
    )
    known = (F.length("title") > 0) & (F.length("surname") > 0)
    keyed = stored(keyed.withColumn("known", F.coalesce(known, F.lit(False))), "edition-keys")
    full = F.when(F.length("first") > 1, F.col("first"))
    spelled_out = keyed.where("known").groupBy("title", "surname", F.substring("first", 1, 1).alias("initial")).agg(
        F.min(full).alias("low"), F.max(full).alias("high")
    )
    spelled_out = stored(spelled_out.where("low = high").drop("high"), "names-behind-initials").withColumnsRenamed({"title": "t", "surname": "s"})
    same = (F.col("title") == F.col("t")) & (F.col("surname") == F.col("s")) & (F.col("first") == F.col("initial"))
    keyed = stored(
        keyed.join(spelled_out, same, "left").select("isbn", "title", "surname", F.coalesce("low", "first").alias("first"), "known"), "full-edition-keys"
    )
    keys = ["title", "surname", "first"]
    works = stored(keyed.where("known").groupBy(*keys).agg(F.min("isbn").alias("id")), "equal-editions")
    groups = connected_components(stored(misspelled_works(works), "misspelled-works"))
    named = works.join(groups, "id", "left").select(*keys, F.coalesce("component", "id").alias("work_id"))
    linked = keyed.where("known").join(stored(named, "named-works"), keys).select("isbn", "work_id")
    return linked.unionByName(keyed.where("NOT known").select("isbn", F.col("isbn").alias("work_id")))

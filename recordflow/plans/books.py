"""Jobs over the ``books`` collection: ordering, paging, projection, search and updates.

Orders always end with the unique ``_id`` so every position is defined.
Global orderings number rows with a distributed range sort; top-k and
paging keep only the rows they need in each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.arithmetic import add_step
from recordflow.operators import ranked_search, search
from recordflow.operators.aggregates import average_of, count_rows, group_count_ranked
from recordflow.operators.mutations import find_one_and_delete, find_one_and_update, update_one
from recordflow.operators.ordering import with_position
from recordflow.operators.query import (first_rows, page, project_exclude, project_include,
                                        regex_match, skip_rows)
from recordflow.session import new_output_dir
from recordflow.sources.sinks import write_and_read, write_table
from recordflow.sources.tables import read_table


def _by_id() -> list[Column]:
    return [F.col("_id").asc()]


def _books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "books")


# ---------------------------------------------------------------- sort, limit, skip, page

def books_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """All books numbered by publication year (nulls first), then ``_id``."""
    books = _books(spark, data_dir).select("_id", "publication_year")
    order = [F.col("publication_year").asc_nulls_first(), F.col("_id").asc()]
    return with_position(books, order).select("position", "_id", "publication_year")


BOOKS_BY_YEAR_SQL = """
SELECT row_number() OVER (ORDER BY publication_year ASC NULLS FIRST, _id) AS position,
       _id, publication_year
FROM books
"""


def books_by_year_desc_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """All books numbered by year descending (nulls last), title by code point, ``_id``."""
    books = _books(spark, data_dir).select("_id", "publication_year", "title")
    order = [F.col("publication_year").desc_nulls_last(), F.col("title").asc_nulls_first(),
             F.col("_id").asc()]
    return with_position(books, order).select("position", "_id", "publication_year", "title")


BOOKS_BY_YEAR_DESC_TITLE_SQL = """
SELECT row_number() OVER (ORDER BY publication_year DESC NULLS LAST,
                                   title ASC NULLS FIRST, _id) AS position,
       _id, publication_year, title
FROM books
"""


def first_five_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five books with the smallest ``_id``."""
    books = _books(spark, data_dir).select("_id", "title")
    return first_rows(books, 5, _by_id()).select("position", "_id", "title")


FIRST_FIVE_BOOKS_SQL = """
SELECT row_number() OVER (ORDER BY _id) AS position, _id, title
FROM (SELECT _id, title FROM books ORDER BY _id LIMIT 5)
"""


def skip_three_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every book but the first three by ``_id``."""
    return skip_rows(_books(spark, data_dir).select("_id", "title"), 3, _by_id())


SKIP_THREE_BOOKS_SQL = """
SELECT _id, title FROM books ORDER BY _id OFFSET 3
"""


def book_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second page of five books by ``_id`` (positions 6 to 10)."""
    books = _books(spark, data_dir).select("_id", "title")
    return page(books, 5, 5, _by_id()).select("position", "_id", "title")


BOOK_PAGE_SQL = """
SELECT position, _id, title FROM (
  SELECT row_number() OVER (ORDER BY _id) AS position, _id, title FROM books)
WHERE position BETWEEN 6 AND 10
"""


# ---------------------------------------------------------------- projection

def books_title_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and author only, without the id; equal pairs are kept."""
    return project_include(_books(spark, data_dir), ["title", "author"], keep_id=False)


BOOKS_TITLE_AUTHOR_SQL = "SELECT title, author FROM books"


def books_without_isbn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field except ``ISBN``."""
    return project_exclude(_books(spark, data_dir), ["ISBN"])


BOOKS_WITHOUT_ISBN_SQL = """
SELECT _id, title, author, genre, publication_year, rating FROM books
"""


# ---------------------------------------------------------------- regex and text search

def books_title_starts_the(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles starting with the letters t, h, e in any case."""
    books = _books(spark, data_dir)
    return books.filter(regex_match("title", "^the")).select("_id", "title")


BOOKS_TITLE_STARTS_THE_SQL = """
SELECT _id, title FROM books WHERE regexp_matches(title, '(?i)^the')
"""


def books_author_ends_lee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors ending in ``lee`` in any case, at the very end or before one final newline."""
    books = _books(spark, data_dir)
    return books.filter(regex_match("author", r"lee\n?\z")).select("_id", "author")


BOOKS_AUTHOR_ENDS_LEE_SQL = r"""
SELECT _id, author FROM books WHERE regexp_matches(author, '(?i)lee\n?$')
"""

TEXT_FIELDS = ["title", "author"]


def book_text_search_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books whose title or author holds the whole word ``road`` (no stemming)."""
    books = _books(spark, data_dir)
    return search.scan_search(books, "Road", TEXT_FIELDS).select("_id", "title")


BOOK_TEXT_SEARCH_ROAD_SQL = r"""
SELECT _id, title FROM books
WHERE list_contains(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+'), 'road')
   OR list_contains(regexp_extract_all(lower(author), '[\p{L}\p{M}\p{Nd}]+'), 'road')
"""


def book_text_index_build(spark: SparkSession, data_dir: str,
                          output: str | None = None) -> DataFrame:
    """Build and write the postings table ``(term, _id)`` over title and author."""
    postings = search.build_text_index(_books(spark, data_dir), "_id", TEXT_FIELDS)
    return write_and_read(spark, postings, "book_text_index", output)


BOOK_TEXT_INDEX_BUILD_SQL = r"""
SELECT DISTINCT term, _id FROM (
  SELECT _id, unnest(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+')) AS term FROM books
  UNION ALL
  SELECT _id, unnest(regexp_extract_all(lower(author), '[\p{L}\p{M}\p{Nd}]+')) AS term FROM books)
"""


# ---------------------------------------------------------------- counts and groups

def count_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """All books, and those published after 2000."""
    counts = count_rows(_books(spark, data_dir), n_after_2000=F.col("publication_year") > 2000)
    return counts.select(F.col("n").alias("n_books"), "n_after_2000")


COUNT_BOOKS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_books,
       CAST(count(*) FILTER (WHERE publication_year > 2000) AS BIGINT) AS n_after_2000
FROM books
"""


def average_publication_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean publication year over books that have one; no row when none has."""
    return average_of(_books(spark, data_dir), "publication_year", "avg_publication_year")


AVERAGE_PUBLICATION_YEAR_SQL = """
SELECT avg(publication_year) AS avg_publication_year,
       CAST(count(publication_year) AS BIGINT) AS n_used
FROM books HAVING count(publication_year) > 0
"""


def books_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books per genre as stored (null is a group), most common first."""
    return group_count_ranked(_books(spark, data_dir), "genre").select(
        "genre", "count", "position")


BOOKS_PER_GENRE_SQL = """
SELECT genre, count, row_number() OVER (ORDER BY count DESC, genre ASC NULLS FIRST) AS position
FROM (SELECT genre, CAST(count(*) AS BIGINT) AS count FROM books GROUP BY genre)
"""


# ---------------------------------------------------------------- updates and deletes

def _default_title(books: DataFrame, largest: bool = False) -> Column:
    order = F.col("_id").desc() if largest else F.col("_id").asc()
    return books.orderBy(order).limit(1).select("title").scalar()


def increment_all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``$inc`` rating by one on every book; a missing rating becomes 1."""
    return _books(spark, data_dir).select("_id", add_step("rating", 1).alias("rating"))


INCREMENT_ALL_RATINGS_SQL = """
SELECT _id, coalesce(rating, 0) + 1 AS rating FROM books
"""


def decrement_year_one(spark: SparkSession, data_dir: str, title: str | None = None) -> DataFrame:
    """Subtract five from the year of the first book (by ``_id``) with the given title.

    The title defaults to that of the book with the smallest ``_id``.
    """
    books = _books(spark, data_dir)
    wanted = F.lit(title) if title is not None else _default_title(books)
    mutation = update_one(books, F.col("title") == wanted,
                          {"publication_year": add_step("publication_year", -5)},
                          _by_id(), flag="changed")
    return mutation.table.select("_id", "publication_year", "changed")


DECREMENT_YEAR_ONE_SQL = """
WITH target AS (
  SELECT min(_id) AS _id FROM books
  WHERE title = (SELECT title FROM books ORDER BY _id LIMIT 1))
SELECT b._id,
       CASE WHEN b._id = t._id THEN coalesce(b.publication_year, 0) - 5
            ELSE b.publication_year END AS publication_year,
       coalesce(b._id = t._id, false) AS changed
FROM books b CROSS JOIN target t
"""


def find_one_and_update_genre(spark: SparkSession, data_dir: str,
                              title: str | None = None, output: str | None = None) -> DataFrame:
    """Set genre ``Classic`` on the first book with the title and return its new image.

    The updated collection is written to a new folder.
    """
    books = _books(spark, data_dir)
    wanted = F.lit(title) if title is not None else _default_title(books)
    mutation, doc = find_one_and_update(books, F.col("title") == wanted,
                                        {"genre": F.lit("Classic")}, _by_id())
    write_table(mutation.table, output or new_output_dir(spark, "books_updated"))
    return doc.select(*books.columns)


FIND_ONE_AND_UPDATE_GENRE_SQL = """
SELECT _id, title, author, 'Classic' AS genre, publication_year, ISBN, rating
FROM books
WHERE title = (SELECT title FROM books ORDER BY _id LIMIT 1)
ORDER BY _id LIMIT 1
"""


def find_one_and_delete_book(spark: SparkSession, data_dir: str,
                             title: str | None = None, output: str | None = None) -> DataFrame:
    """Delete the first book with the title and return it as stored.

    The title defaults to that of the book with the largest ``_id``; the
    collection without the book is written to a new folder.
    """
    books = _books(spark, data_dir)
    wanted = F.lit(title) if title is not None else _default_title(books, largest=True)
    mutation, doc = find_one_and_delete(books, F.col("title") == wanted, _by_id())
    write_table(mutation.table, output or new_output_dir(spark, "books_remaining"))
    return doc


FIND_ONE_AND_DELETE_BOOK_SQL = """
SELECT * FROM books
WHERE title = (SELECT title FROM books ORDER BY _id DESC LIMIT 1)
ORDER BY _id LIMIT 1
"""


def book_text_search_indexed(spark: SparkSession, data_dir: str, query: str = "Road",
                             index: str | None = None) -> DataFrame:
    """The whole-word search answered through the postings table instead of a scan.

    ``index`` is the folder that ``book_text_index_build`` wrote; without one the
    index is built first.  The search reads only the postings of the query's
    terms and semi-joins back to the books.
    """
    books = _books(spark, data_dir)
    postings = spark.read.parquet(index) if index else book_text_index_build(spark, data_dir)
    return search.text_search(books, postings, query, "_id").select("_id", "title")


BOOK_TEXT_SEARCH_INDEXED_SQL = BOOK_TEXT_SEARCH_ROAD_SQL


def book_search_ranked(spark: SparkSession, data_dir: str, words: str = "the red bolt",
                       phrases: tuple[str, ...] = ("the road",), index: str | None = None) -> DataFrame:
    """The ten books that fit words and phrases best, for a reader who wants good matches first.

    ``index`` is where the ranked index is written; a new folder if not given.
    """
    books = _books(spark, data_dir)
    ranked = write_and_read(spark, ranked_search.build_ranked_index(books, "_id", TEXT_FIELDS),
                            "ranked_book_index", index)
    best = ranked_search.ranked_search(ranked, books.count(), "_id", words, phrases)
    place = F.row_number().over(Window.orderBy(F.col("score").desc(), "_id")).cast("long")
    return best.join(books, "_id").select(place.alias("position"), "_id", "title", "score")


def book_search_misspelt(spark: SparkSession, data_dir: str, query: str = "Raod Bolt") -> DataFrame:
    """Books that a reader looks for with a typing error in the words."""
    postings = book_text_index_build(spark, data_dir)
    misspellings = write_and_read(spark, ranked_search.build_misspelling_index(postings),
                                  "misspelt_book_terms")
    found = ranked_search.forgiving_search(postings, misspellings, query, "_id")
    return found.join(_books(spark, data_dir), "_id").select("_id", "title", "n_found", "n_exact")

"""Target tables declared in a database from the model."""

import duckdb

from shelfkit.spec import BOOKS, STAGING, create_table_sql


def test_declared_tables_carry_keys_and_bounds():
    book = create_table_sql(BOOKS, "book")
    assert "sku NVARCHAR(255) NOT NULL" in book
    assert "description NVARCHAR(MAX)" in book
    assert "title NVARCHAR(255)" in book
    assert "PRIMARY KEY (sku)" in book
    assert "FOREIGN KEY (publisher_id) REFERENCES publisher (publisher_id)" in book
    link = create_table_sql(BOOKS, "book_author")
    assert "PRIMARY KEY (sku, author_id)" in link
    assert "author_name NVARCHAR(255)" in create_table_sql(BOOKS, "author")


def test_declared_tables_create_in_a_database_and_enforce_keys():
    con = duckdb.connect()
    for table in [STAGING, *BOOKS.table_names]:
        con.execute(create_table_sql(BOOKS, table, bounded_type="VARCHAR({n})", text_type="VARCHAR"))
    con.execute("INSERT INTO author VALUES (1, 'An')")
    try:
        con.execute("INSERT INTO book_author VALUES ('B1', 1)")
        raise AssertionError("a link to a missing book was accepted")
    except duckdb.ConstraintException:
        pass


def test_staging_is_declared_without_keys():
    staging = create_table_sql(BOOKS, STAGING)
    assert "KEY" not in staging and "NOT NULL" not in staging
    assert "src_seq BIGINT" in staging and "title NVARCHAR(255)" in staging and "description NVARCHAR(MAX)" in staging

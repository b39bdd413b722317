from strata.operators import books


def lines(spark, rows):
    return spark.createDataFrame(rows, "export_file string, line_no int, line string")


HEADER = "book_id;title;author;category;price"


def test_parse_and_quarantine_reasons(spark):
    df = lines(spark, [
        ("e1", 1, HEADER),
        ("e1", 2, 'B1;"Title; with semicolon";Ann;Novela;21.3'),
        ("e1", 3, "   "),
        ("e1", 4, "B2;T;A;C;21,3"),
        ("e1", 5, "B3;T;A;C;n/a"),
        ("e1", 6, "B4;T"),
        ("e1", 7, " ;T;A;C;1.0"),
        ("e1", 8, "B5;  Padded  ;;C;7"),
        ("e1", 9, "B6;T;A;C;"),
    ])
    parsed = books.parse_export_lines(df)
    got = {r.line_no: r.reason for r in books.line_validity(parsed).collect()}
    assert got == {2: None, 4: "price", 5: "price", 6: "field_count", 7: "book_id", 8: None, 9: "price"}
    valid = {r.book_id: r for r in books.valid_books(parsed).collect()}
    assert valid["B1"].title == "Title; with semicolon" and valid["B1"].price == 21.3
    assert valid["B5"].title == "Padded" and valid["B5"].author is None and valid["B5"].price == 7.0


def test_latest_catalog_and_price_changes(spark):
    df = lines(spark, [
        ("e1", 1, HEADER), ("e1", 2, "B1;T;A;C;10.0"), ("e1", 3, "B2;T;A;C;5.0"),
        ("e2", 1, HEADER), ("e2", 2, "B1;T2;A;C;12.0"), ("e2", 3, "B1;T3;A;C;13.0"), ("e2", 4, "B2;T;A;C;n/a"),
        ("e3", 1, HEADER), ("e3", 2, "B1;T3;A;C;13.0"), ("e3", 3, "B2;T;A;C;6.0"),
    ])
    parsed = books.parse_export_lines(df)
    catalog = {r.book_id: (r.title, r.price) for r in books.latest_catalog(parsed).collect()}
    assert catalog == {"B1": ("T3", 13.0), "B2": ("T", 6.0)}
    changes = sorted(tuple(r) for r in books.price_changes(parsed).collect())
    assert changes == [("B1", "e2", 10.0, 13.0), ("B2", "e3", 5.0, 6.0)]

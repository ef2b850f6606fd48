from lakegate.operators.persons import identity_groups, person_profiles


def _customers(spark, rows):
    return spark.createDataFrame(
        [(key, name, city, email, phones, "raw/a.xml", i) for i, (key, name, city, email, phones) in enumerate(rows)],
        "customer_key long, Name string, City string, Email string, Phones array<string>, source_file string, record_pos int",
    ).selectExpr("*", "timestamp'2024-01-01' AS uploaded_at")


def test_links_chain_and_blank_values_link_nobody(spark):
    # Made-up people.
    records = _customers(
        spark,
        [
            (9, "Ann", "Rome", " A@x.example ", None),
            (7, "Bea", "Rome", "a@X.example", ["+1 (2) 3", None]),
            (8, "Cas", "Oslo", " ", ["123", "none"]),
            (3, " cas ", "OSLO", None, []),
            (4, "Dan", "Oslo", "", ["-"]),
            (5, "Dán", "Oslo", " ", ["none"]),
            (5, "Dán", "Oslo", " ", ["none"]),
        ],
    )
    found = {tuple(row) for row in identity_groups(records).collect()}
    assert found == {(9, 3, 4), (7, 3, 4), (8, 3, 4), (3, 3, 4), (4, 4, 1), (5, 5, 1)}


def test_no_customers(spark):
    assert identity_groups(_customers(spark, [])).isEmpty()


def test_profile_takes_the_latest_details_and_all_activity(spark):
    records = _customers(spark, [(2, "Ann", "Rome", "a@x.example", ["1-2"]), (1, "Anna", "Bonn", "a@x.example", ["3"]), (1, "Anne", "Bonn", " ", None)])
    bought = spark.createDataFrame([(1, 0.1), (2, 0.2)], "customer_key long, Amount double").selectExpr("*", "date'2024-01-02' AS PurchaseDate")
    rated = spark.createDataFrame([(1, 5), (2, 2)], "customer_key long, Rating int")
    (row,) = person_profiles(records, identity_groups(records), bought, rated).drop("last_purchase").collect()
    assert tuple(row) == (1, [1, 2], "Anne", "Bonn", "a@x.example", ["12", "3"], 2, 0.3, 2, 3.5)

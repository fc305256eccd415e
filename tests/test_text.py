import unicodedata

from pyspark.sql.functions import col

from tests.support import as_tuples, create_df_from_tuples
from tunemart.functions.keys import hash_key
from tunemart.functions.text import normal_title, platform, floor_coordinate


def apply_to_texts(spark, transform, texts) -> dict:
    df = create_df_from_tuples(spark, [(text,) for text in texts], "text")
    return dict(as_tuples(df.select("text", transform(col("text")))))


def test_titles_are_nfc_normalized_and_unicode_lowercased(spark):
    titles = ["CAFÉ", "Å", "한", "İI", "ΟΔΟΣ", "ẞ", "A  B"]
    assert apply_to_texts(spark, normal_title, titles) == {
        title: unicodedata.normalize("NFC", title).lower() for title in titles
    }


def test_ascii_whitespace_in_titles_is_collapsed_and_trimmed(spark):
    expected = {" A\t\r\n\v\fB  ": "a b", "\t": "", None: None}
    assert apply_to_texts(spark, normal_title, expected) == expected


def test_platform_is_first_field_in_first_parentheses(spark):
    expected = {
        '"A/1 ( Sys ; tv) (x)"': "Sys",
        "A (b(c)": "b(c",
        "A ( ) (x)": None,
        "A (b": None,
    }
    assert apply_to_texts(spark, platform, expected) == expected


def test_coordinates_are_floored_without_precision_loss(spark):
    valid = {
        "-0.5": -1,
        "-0.0": 0,
        "9.99999999999999999999": 9,
        "-90": -90,
        "0090.00": 90,
    }
    invalid = [
        "90.00000000000000000001",
        "9" * 30,
        "1e1",
        "+1",
        "1.",
        ".5",
        "5\n",
        "٣",
        "",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert (
        apply_to_texts(spark, lambda column: floor_coordinate(column, 90), expected)
        == expected
    )


def test_hash_key_separator_prevents_concatenation_collisions(spark):
    df = create_df_from_tuples(spark, [("1", "2X"), ("12", "X")], "a", "b")
    for separator, expected_distinct_count in (("", 1), ("|", 2)):
        keys_df = df.select(hash_key(df.a, df.b, separator=separator))
        assert len(set(as_tuples(keys_df))) == expected_distinct_count

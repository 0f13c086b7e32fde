"""Column functions against fixed vectors (all values invented for these tests)."""

import math

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from privlayers.functions.amounts import parse_amount
from privlayers.functions.cpf import cpf_digits, cpf_valid
from privlayers.functions.privacy import SALT_VARIABLE, SaltError, job_salt, mask_email, mask_phone, salted_hash
from privlayers.functions.shapes import email_ok, phone_ok


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_salted_hash_vector_and_null(spark):
    out = one_col(spark, ["123.456.789-00", None, "", "12345678900"], lambda c: salted_hash(c, "fixture-salt"))
    assert out[0] == "2c5cab1334a692e12ab6330ea72dce586c2bc543558f18dffea70c46bc640ad2"
    assert out[1] is None
    assert len(out[2]) == 64 and out[2] != out[0] and out[3] != out[0]


@pytest.mark.parametrize("salt", ["", None, 5])
def test_salted_hash_refuses_missing_salt(salt):
    with pytest.raises(SaltError) as err:
        salted_hash("cpf", salt)
    assert "fixture" not in str(err.value)


def test_salt_stays_out_of_names_plans_and_errors(spark):
    df = spark.createDataFrame([("1",)], "cpf string").select(salted_hash("cpf", "s3cr3t-salt", "h"))
    assert df.columns == ["h"]
    assert "s3cr3t-salt" not in df._jdf.queryExecution().toString()
    with pytest.raises(AnalysisException) as error:
        df.select("unknown").collect()
    assert "s3cr3t-salt" not in str(error.value)


def test_jobs_refuse_to_run_without_a_salt(monkeypatch):
    monkeypatch.delenv(SALT_VARIABLE, raising=False)
    with pytest.raises(SaltError):
        job_salt(None)
    monkeypatch.setenv(SALT_VARIABLE, "own")
    assert job_salt(None) == "own" and job_salt("given") == "given"


def test_mask_email_vectors(spark):
    cases = {
        "ana.lima@example.org": "a***@example.org",
        "a@example.org": "a***@example.org",
        "a@b@example.org": "a***@example.org",
        "a@@example.org": "a***@example.org",
        "élia@example.org": "é***@example.org",
        " ana@example.org": " ***@example.org",
        "ana@": "a***@",
        "ana\nlima@example.org": "a***@example.org",
        "@example.org": "@example.org",
        "no-at-sign": "no-at-sign",
        "": "",
    }
    out = one_col(spark, list(cases) + [None], mask_email)
    assert out == list(cases.values()) + [None]


def test_mask_phone_vectors(spark):
    cases = {
        "+55 11 91234-5678": "+55 11 91234-****",
        "5511912345678": "551191234****",
        "1234": "****",
        "91234-5678\n": "91234-****\n",
        "91234-5678\n\n": "91234-5678\n\n",
        "91234-5678\r\n": "91234-5678\r\n",
        "123": "123",
        "91234-5678 ": "91234-5678 ",
        "91234-5678 x12": "91234-5678 x12",
        "": "",
    }
    out = one_col(spark, list(cases) + [None], mask_phone)
    assert out == list(cases.values()) + [None]


def test_parse_amount_vectors(spark):
    cases = {
        "29.85": 29.85, " 29.85 ": 29.85, "\t1e2\n": 100.0, "1e3": 1000.0, "-3.5": -3.5, ".5": 0.5,
        " ": None, "": None, "abc": None, "29,85": None, "N/A": None, "-": None, "1.5d": None,
        "0x10": None, "inf": None,
    }
    out = one_col(spark, list(cases) + [None, "NaN", "-nan", "Infinity", "-INFINITY"], parse_amount)
    assert out[: len(cases) + 1] == list(cases.values()) + [None]
    assert math.isnan(out[-4]) and math.isnan(out[-3])
    assert out[-2] == float("inf") and out[-1] == float("-inf")


def test_cpf_digits_and_validity(spark):
    # CPFs below are generated test numbers, not real people's.
    values = ["529.982.247-25", "52998224725", "529 982 247 25", "529.982.247-26", "000.000.000-00",
              "111.111.111-11", "29982247-25", "5299822472", None, "abc"]
    digits = one_col(spark, values, cpf_digits)
    valid = one_col(spark, values, cpf_valid)
    assert digits[:3] == ["52998224725"] * 3
    assert digits[6] is None and digits[7] is None
    assert valid == [True, True, True, False, False, False, False, False, None, False]


def test_email_and_phone_shapes(spark):
    emails = ["ana@example.org", "a@b.c", "ana@@example.org", "@example.org", "ana@example", "ana@.org",
              "ana@org.", " ana@example.org", "ana\n@example.org", "", None]
    assert one_col(spark, emails, email_ok) == [True, True, False, False, False, False, False, False, False, False, None]
    phones = ["+55 11 91234-5678", "(11) 91234-5678", "11912345678", "123456789", "+55 11 91234-5678 ",
              "91234-5678 ramal 12", "", None, "55119123456789"]
    assert one_col(spark, phones, phone_ok) == [True, True, True, False, False, False, False, None, False]


def test_cpf_is_normalised_once_per_row(spark, capsys):
    spark.range(1).selectExpr("cast(id AS string) AS cpf").select(cpf_valid("cpf").alias("valid")).explain()
    assert 1 <= capsys.readouterr().out.count("translate(") <= 2


def test_cpf_check_takes_no_digit_from_text(spark, capsys):
    spark.range(1).selectExpr("cast(id AS string) AS cpf").select(cpf_valid("cpf").alias("valid")).explain()
    assert "substring" not in capsys.readouterr().out

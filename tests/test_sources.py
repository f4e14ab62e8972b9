"""Readers, column contracts and the atomic table store."""

import os

import pytest

from panelmart import jobs
from panelmart.operators.reshape import build_period_fact
from panelmart.sources.contracts import ContractError, ingest_long_source, ingest_population, ingest_spine
from panelmart.sources.csv import read_csv, read_delimited, read_name_rules, read_with_preamble


def write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_every_header_spelling_gives_the_same_spine(spark):
    a = spark.createDataFrame([(1, "AAA", "Alpha", "NA", "x")], "`LINE NO` bigint, `ISO3 CODE` string, `LABEL EN` string, `ISO2 CODE` string, geo_shape string")
    b = spark.createDataFrame([(1, "AAA", "Alpha", "NA")], "line_no bigint, iso3_code string, label_en string, ISO2CODE string")
    ra, rb = ingest_spine(a).collect(), ingest_spine(b).collect()
    assert ra == rb and ra[0].iso2 == "NA" and ra[0].continent is None
    assert "geo_shape" not in ingest_spine(a).columns


def test_missing_required_columns_fail_by_name(spark):
    with pytest.raises(ContractError, match="iso3"):
        ingest_spine(spark.createDataFrame([(1, "Alpha")], "line_no bigint, label_en string"))
    with pytest.raises(ContractError, match="market_year"):
        ingest_long_source(spark.createDataFrame([("x", "P", 1.0)], "country_name string, attribute_description string, value double"))


def test_long_source_binds_by_name_not_position(spark):
    df = spark.createDataFrame([("1.5", "2001", "Brazil", "Production")], "value string, market_year string, country_name string, attribute_description string")
    row = ingest_long_source(df).first()
    assert (row.country_name, row.market_year, float(row.value), row.country_code) == ("Brazil", 2001, 1.5, None)


def test_csv_keeps_na_and_doubled_quotes(spark, scratch):
    # A made-up rules file with a quoted comma and doubled quotes.
    path = write(os.path.join(scratch, "rules.csv"),
                 'usda_name,iso3,action,note\n"Taiwan, Province","TWN",map,"the ""short"" form"\nNamibia,NA,map,code NA\n')
    rows = read_name_rules(spark, path).orderBy("line_no").collect()
    assert rows[0].source_name == "Taiwan, Province" and rows[0].note == 'the "short" form'
    assert rows[1].iso3 == "NA"
    raw = read_csv(spark, path).collect()
    assert raw[1]["iso3"] == "NA"


def test_semicolon_file_with_commas_and_line_breaks(spark, scratch):
    path = write(os.path.join(scratch, "codes.csv"), 'ISO3 CODE;LABEL EN;geo_shape\nAAA;Alpha;"1,2,\n3,4"\nBBB;Beta;\n')
    rows = ingest_spine(read_delimited(spark, path)).orderBy("iso3").collect()
    assert [(r.iso3, r.country_name) for r in rows] == [("AAA", "Alpha"), ("BBB", "Beta")]


def test_preamble_with_blank_lines_and_byte_order_mark(spark, scratch):
    path = write(os.path.join(scratch, "pop.csv"),
                 '﻿"Data Source","Made up"\n\n"Last Updated","never"\n\n"Country Name","Country Code","2019","2020"\n'
                 '"Alpha","AAA","12.9",""\n"World","WLD","100","101"\n')
    df = read_with_preamble(spark, path, skip=4)
    assert df.columns == ["Country Name", "Country Code", "2019", "2020"]
    rows = {r["Country Code"]: (r["2019"], r["2020"]) for r in df.collect()}
    assert rows == {"AAA": ("12.9", None), "WLD": ("100", "101")}


@pytest.mark.parametrize("multiline", [False, True])
def test_preamble_is_told_by_content_in_every_file_and_split(spark, scratch, multiline):
    folder = os.path.join(scratch, "pop")
    os.mkdir(folder)
    head = '"Data Source","Made up, part {0}"\n\n"Last Updated","never"\n\n"Country Name","Country Code","Indicator","2020"\n'
    name = "Al\npha" if multiline else "Alpha"
    for part in range(3):
        lines = "".join(f'"{name}","{part}-{i}","People",{i}\n' for i in range(400))
        write(os.path.join(folder, f"{part}.csv"), head.format(part) + lines)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        df = read_with_preamble(spark, folder, multiline=multiline)
        assert multiline or df.rdd.getNumPartitions() > 3
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((r["Country Name"], r["Country Code"], r["2020"]) for r in rows) == sorted(
        (name, f"{part}-{i}", str(i)) for part in range(3) for i in range(400))


def test_a_row_without_all_cells_is_an_error_below_a_preamble(spark, scratch):
    path = write(os.path.join(scratch, "pop.csv"), '"Source","x"\n"Name","Code","Indicator","2020"\n"Alpha","AAA","People"\n')
    with pytest.raises(Exception, match="lacks cells"):
        read_with_preamble(spark, path, skip=1).collect()
    with pytest.raises(ValueError, match="no header"):
        read_with_preamble(spark, write(os.path.join(scratch, "other.csv"), "a,b,c\na,b\n1,2\n"), skip=1)


def test_star_from_csv_keeps_line_breaks_in_every_text(spark, scratch):
    files = {
        "supply_obs": 'Country_Name,Market_Year,Attribute_Description,Value,Unit_Description\n"North\nLand",2020,Domestic Consumption,2,"bags\n(60)"\n',
        "area_codes": 'ISO3 CODE;LABEL EN;REGION;geo_shape\nNLD;"North\nLand";"far\naway";"x\ny"\nNLD;"Later\nname";;\n',
        "name_overrides": 'source_name,iso3,action,note\n"Old\nLand",NLD,map,"a ""note""\nof two lines"\n',
        "population_wide": '"Source","x"\n\n"Updated","y"\n\n"Country Name","Country Code","Indicator Name","2020"\n"North\nLand",NLD,"Head\ncount",3000\n',
    }
    for name, text in files.items():
        write(os.path.join(scratch, f"{name}.csv"), text)
    rows = [r.asDict() for r in jobs.build_star_from_csv(spark, scratch).collect()]
    assert [(r["country_name"], r["region"], r["population"], int(r["domestic_consumption_kg"])) for r in rows] == [("North\nLand", "far\naway", 3000, 120_000)]


def test_long_source_headers_may_differ_in_case_and_spacing(spark):
    raw = spark.createDataFrame([("Alpha", "2000", "Production", "1.5")], "`Country_Name` string, `MARKET YEAR` string, attribute_description string, Value string")
    row = ingest_long_source(raw).first()
    assert (row["country_name"], row["market_year"], float(row["value"]), row["load_batch"]) == ("Alpha", 2000, 1.5, None)


def test_population_columns_may_be_plain_years(spark):
    wide = spark.createDataFrame([("Alpha", "AAA", "10.9", None, "x")], "`Country Name` string, `Country Code` string, `1999` string, `2000` string, ` ` string")
    codes = spark.createDataFrame([("AAA",)], "iso3 string")
    assert [tuple(r) for r in build_period_fact(ingest_population(wide), codes).collect()] == [("AAA", 1999, 10)]
    with pytest.raises(ContractError, match="country_code"):
        ingest_population(wide.drop("Country Code"))


def test_name_rules_keep_their_line_numbers(spark, scratch):
    path = write(os.path.join(scratch, "rules.csv"), "line_no,source_name,iso3,action,note\n9,Alfa,AAA,map,\n4,Alfa,BBB,map,\n")
    assert sorted(r["line_no"] for r in read_name_rules(spark, path).collect()) == [4, 9]

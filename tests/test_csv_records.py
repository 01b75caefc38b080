"""CSV records equal those of Python's csv module, wherever quotes stand. All cells are made up."""

import csv
import io
import random

from pyspark.sql import functions as F

from pricelens.operators.csv_records import assemble_records, number_records, split_cells

FILES = [
    'a,b\npipe 5",1\nnext,2\nlast,3', '"a\nb",c\n"d"" e\n,f",g\nh', 'x,"half" more,y\n"",""\n\n"a"\n', '1,2\n"\n\n",3\n4', 'a "quoted" word,b\n"c",d "e"',
    '"a,b"",c\nd",e\n5",6\n"7""",8', ',,\n"",,""\n"x"y"z,1',
]


def records(spark, files, block):
    lines = [(k, n, line) for k, text in enumerate(files) for n, line in enumerate(text.split("\n"))]
    numbered = number_records(spark.createDataFrame(lines, "file_id long, line_no long, text string"), block)
    rows = assemble_records(numbered).select("file_id", "record_no", split_cells(F.col("text")).alias("cells")).collect()
    found = [{} for _ in files]
    for r in rows:
        found[r.file_id][r.record_no] = r.cells
    return [[rows[k] for k in range(len(rows))] for rows in found]


def test_records_equal_those_of_the_csv_module(spark):
    dice = random.Random(2)
    files = FILES + ["\n".join("".join(dice.choices(['"', '""', ",", "a", "b c", "\n"], k=12)) for _ in range(8)) + '\n' for _ in range(60)]
    files = [text for text in files if text.strip() and csv_rows(text + 'end,"')[-1][0] == "end"]
    assert len(files) > 20
    wanted = [csv_rows(text) for text in files]
    for block in (2, 3, 1 << 16):
        assert records(spark, files, block) == wanted


def csv_rows(text):
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def test_an_open_quote_takes_no_later_lines(spark):
    assert records(spark, ['a,b\nc,"open\n' + "later,1\n" * 50], 4) == [[["a", "b"], ["c", "open"]]]

"""Quarantine validators on hand-written lines, one per failing check."""

from tests.helpers import lines_table
from verba.sources import lines as L

# Made-up execution export lines; the comment after each names the expected reason.
EXECUTION_LINES = [
    "execution_id;project_id;institution_id;person_id;tender_id;contract_value;total_value;signed_date;start_date;end_date",  # header
    "",  # blank
    "1;2;3;;;10.00;12.00;01/02/2014;05/02/2014;\r",  # valid, trailing CR
    "1;2;3;;;10.00;12.00;01/02/2014",  # field_count
    "ID-7;2;3;;;10.00;12.00;;;",  # bad_id
    "1;2;3;N/A;;10.00;12.00;;;",  # bad_id (optional id present but not a number)
    "1;2;99999999999999999999;;;10.00;12.00;;;",  # bad_id (overflow)
    "1;2;3;;;1234,56;12.00;;;",  # bad_amount
    "1;2;3;;;;12.00;;;",  # bad_amount (contract required)
    "1;2;3;;;10.00;n/d;;;",  # bad_amount (total present but not plain)
    "1;2;3;;;10.00;;31/02/2014;;",  # bad_date (total may be empty)
    "1;2;3;;;10.00;12.00;01/02/2014;1/2/2014;",  # bad_date
    " 1 ;2;3;;; 10.00 ;12.00;;;",  # valid: spaces around numbers
]


def test_execution_validator_reasons(spark):
    got = {r.line_no: r.reason for r in L.validate_execution_lines(lines_table(spark, "\n".join(EXECUTION_LINES))).collect()}
    assert got == {
        4: "field_count",
        5: "bad_id",
        6: "bad_id",
        7: "bad_id",
        8: "bad_amount",
        9: "bad_amount",
        10: "bad_amount",
        11: "bad_date",
        12: "bad_date",
    }


def test_institution_validator_reasons(spark):
    # Made-up registry lines.
    text = "\n".join(
        [
            "institution_id;type_id;name;tax_id",
            '7;1;"Agência; Anexo";00012',
            "7;1;Name",
            "x;1;Name;1",
            "7;one;Name;1",
            "7;;;1",
            "7;;Name;",
        ]
    )
    got = {r.line_no: r.reason for r in L.validate_institution_lines(lines_table(spark, text)).collect()}
    assert got == {3: "field_count", 4: "bad_id", 5: "bad_type", 6: "missing_name", 7: "missing_tax_id"}


def test_campaign_validator_reasons(spark):
    good = '39;"technical";"divorced";"vocational";"no";"yes";"no";"mobile";"may";"thu";36;2;999;0;"none";-1.8;93.516;-31.8;1.07;5020.0;"no"'
    # Made-up contact lines derived from one valid line.
    text = "\n".join(
        [
            '"age";"job";"marital"',
            good,
            good.rsplit(";", 1)[0],
            good.replace("39;", "NA;", 1),
            good.replace(";36;", ";3x;"),
            good.replace('"technical"', '" technical "'),
            good.replace('"technical"', '""'),
            good.replace('"no"', '"NO"').replace(';"NO";"yes";"NO"', ';"no";"yes";"no"'),
            good.replace("1.07", "1,07"),
        ]
    )
    got = {r.line_no: r.reason for r in L.validate_campaign_lines(lines_table(spark, text)).collect()}
    assert got == {
        3: "field_count", 4: "bad_number", 5: "bad_number", 6: "bad_category", 7: "bad_category", 8: "bad_label", 9: "bad_number"
    }


def test_header_lines_inside_files_are_skipped_by_scans(spark):
    text = '"age";"job"\n39;"technical"\n"age";"x"\n40;"manual"'
    rows = L.scan_campaign_lines(lines_table(spark, text)).collect()
    assert [(r.line_no, r.age, r.job, r.y) for r in rows] == [(2, 39.0, "technical", None), (4, 40.0, "manual", None)]

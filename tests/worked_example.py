"""Thirteen synthetic loans, each covering a business rule, and the manually calculated report."""

from tests.building import make_loan, review, make_review_tables

CRE = "Commercial Real Estate Mtgs"
MULTIFAMILY = "Multifamily Mtgs 5+ Units"

TABLES = {
    "loans": [
        # Collateral values take precedence, and the review does not overwrite non-null values.
        make_loan("A01", "01-10000001", source_code="AFS", category=CRE),
        # For commercial loans, FICO falls back to origination, but LTV does not fall back to loan facts.
        make_loan(
            "A02",
            "01-10000002",
            source_code="AFS",
            category=MULTIFAMILY,
            curr_fico=None,
        ),
        # Join key normalization for 7-form IDs (712345-9 -> 07123459), and a duplicate review.
        make_loan("A03", "01-712345-9", curr_fico=710),
        # A null employee LTV overrides the standard LTV.
        make_loan("A04", "01-10000004", curr_fico=720),
        # Null category and lien position; zero is not missing; included despite a null review status.
        make_loan(
            "A05",
            "01-10000005",
            source_code="IL",
            category=None,
            curr_fico=0,
            lien_position=None,
        ),
        # Uses the employee CLTV; loan status needs normalizing; included despite a failed review.
        make_loan(
            "A06", "01-10000006", source_code="IL", loan_status="open ", lien_position=2
        ),
        # Matches two review lists, so the join produces two report rows.
        make_loan("A07", "01-10000007", curr_fico=None),
        # Shares the customer key of A04, and was not reviewed.
        make_loan("A08", "02-10000004", curr_fico=740, lien_position=2),
        # Null servicing ID; the review's account ID is lowercase.
        make_loan("A09", None, source_code="AFS", curr_fico=None),
        # The collateral key is not normalized, so the collateral join finds no match.
        make_loan("A10", "01-754321-0", source_code="AFS", category=CRE, curr_fico=750),
        # Filtered out by month-end date, source code and loan status, respectively.
        make_loan("A11", "01-10000011", date_key=20171130),
        make_loan("A12", "01-10000012", source_code="OTH"),
        make_loan("A13", "01-10000013", source_code="IL", loan_status="CLOSED"),
    ],
    "origination": [
        ("10000001", 601),
        ("10000002", 602),
        ("07123459", 603),
        ("10000004", 604),
        ("10000005", None),
        ("07543210", 610),
    ],
    "loan_facts": [
        ("01-10000002", 52, 62),
        ("01-07123459", 53, 63),
        ("01-10000004", 54, 64),
        ("01-10000005", 55, 65),
        ("01-10000006", 56, 66),
    ],
    "employee_facts": [("10000004", None, 44), ("10000006", 36, 46)],
    "collateral": [
        ("10000001", 651, 71),
        ("10000002", None, None),
        ("07543210", 660, 79),
    ],
    **make_review_tables(
        review("AFS", "A01", 81, 701, 751, formatted_id="01-10000001"),
        review("AFS", "A02", 82, 702, 752, formatted_id="01-10000002"),
        review("AFS", "a09", 89, 709, 759),
        review("ML", "01-712345-9", 83, 703, 753),
        review("ML", "01-712345-9", 83, 703, 753),
        review("ML", "01-10000004", 84, 704, 754),
        review("ML", "01-10000007", 87, 707, 757),
        review("IL", "01-10000007", 97, 717, 767, "N"),
        review("IL", "01-10000005", 85, 705, 755, None),
        review("IL", "01-10000006", 86, 706, 756, "N"),
        review("IL", "01-10000013", 88, 708, 758),
    ),
}

REPORT_COLUMNS = (
    "account_id",
    "curr_fico",
    "orig_fico",
    "orig_ltv",
    "check_status",
    "included",
)

EXPECTED_REPORT = [
    ("A01", 700, 651, 71, "Y", "Y"),
    ("A02", 752, 602, 82, "Y", "Y"),
    ("A03", 710, 603, 53, "Y", "Y"),
    ("A04", 720, 604, 84, "Y", "Y"),
    ("A05", 0, 705, 65, None, "Y"),
    ("A06", 700, 706, 46, "N", "Y"),
    ("A07", 757, 707, 87, "Y", "Y"),
    ("A07", 767, 717, 97, "N", "Y"),
    ("A08", 740, 604, 44, None, "N"),
    ("A09", 759, 709, 89, "Y", "Y"),
    ("A10", 750, 610, None, None, "N"),
]

"""CIKs (company ids), accession numbers and the SEC EDGAR URLs built from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from filinglake.functions.columns import ColumnOrExpr, to_column

CIK_WIDTH = 10

# EDGAR endpoints for the ticker registry, filing documents, submissions and XBRL company facts.
COMPANY_TICKERS_URL = "https://www.sec.gov/files/company_tickers.json"
ARCHIVES_URL = "https://www.sec.gov/Archives/edgar/data/"
SUBMISSIONS_URL = "https://data.sec.gov/submissions/"
COMPANY_FACTS_URL = "https://data.sec.gov/api/xbrl/companyfacts/"


def normalize_cik(cik: ColumnOrExpr) -> Column:
    """Return the CIK as a string, zero-padded to ten characters. Longer values are not truncated."""
    digits = to_column(cik).cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(CIK_WIDTH)), "0")


def accession_folder(accession_number: ColumnOrExpr) -> Column:
    """Return the accession number without hyphens, as it appears in document paths."""
    return F.replace(to_column(accession_number), F.lit("-"))


def filing_url(
    cik: ColumnOrExpr, accession_number: ColumnOrExpr, document: ColumnOrExpr
) -> Column:
    """Build the URL of a filing document."""
    slash = F.lit("/")
    cik_str = to_column(cik).cast("string")
    return F.concat(
        F.lit(ARCHIVES_URL),
        cik_str,
        slash,
        accession_folder(accession_number),
        slash,
        to_column(document),
    )


def extract_accession_folder(url: ColumnOrExpr) -> Column:
    """Extract the accession folder from a URL built by :func:`filing_url`."""
    return F.split_part(
        F.substr(to_column(url), F.lit(len(ARCHIVES_URL) + 1)), F.lit("/"), F.lit(2)
    )


def build_payload_url(base_url: str, cik: ColumnOrExpr) -> Column:
    """Build the URL of a company's JSON payload under ``base_url``."""
    return F.concat(F.lit(f"{base_url}CIK"), normalize_cik(cik), F.lit(".json"))


def export_prefix(ticker: ColumnOrExpr, cik: ColumnOrExpr) -> Column:
    """Build the prefix for a company's exports, like ``TICKER_0000001234``."""
    return F.concat(to_column(ticker), F.lit("_"), normalize_cik(cik))

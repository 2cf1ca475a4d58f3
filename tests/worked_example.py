"""Sample data and expected output for two snapshots of one city, small enough to verify by hand."""

from tests.helpers import day

# Only listings 1 and 2 qualify. Listing 2 is exactly at the response rate threshold and its
# rating is compared unscaled; listing 3 is just below the threshold.
LISTINGS_CSV = """id,accommodates,host_response_rate,review_scores_rating
1,2,100%,95
2,4,85%,20
3,6,84%,99
4,3,N/A,90
5,5,90%,
"""

JANUARY_CALENDAR_CSV = """listing_id,date,available,price
1,2020-01-01,f,$100.00
2,2020-01-01,f,$200.00
1,2020-01-02,t,$100.00
2,2020-01-02,t,$200.00
3,2020-01-02,t,$300.00
4,2020-01-02,f,$900.00
1,2020-01-03,t,$50.00
9,2020-01-03,t,"$1,250.00"
2,2020-01-03,,$80.00
5,2020-01-03,T,$80.00
1,2020-01-04,t,
2,2020-01-04,f,$70.00
1,2020-03-01,t,$60.00
2,2020-03-01,t,$60.00
5,2020-03-01,f,$60.00
1,,t,$10.00
"""

MARCH_CALENDAR_CSV = """listing_id,date,available,price
1,2020-03-01,t,$90.00
2,2020-03-01,f,$60.00
5,2020-03-01,f,$60.00
1,2020-04-01,t,$70.00
"""

# Fields: snapshot, date, available, total, booked, min/max/mean/stddev of price, guest capacity.
EXPECTED_SUMMARY = [
    (day("2020-01"), day("2020-01-02"), 3, 4, 1, 200, 300, 250, 70.710678, 4),
    (day("2020-01"), day("2020-01-03"), 2, 4, 2, 1250, 1250, 1250, None, 0),
    (day("2020-01"), day("2020-01-04"), 1, 2, 1, None, None, None, None, None),
    (day("2020-01"), day("2020-03-01"), 2, 3, 1, 60, 60, 60, 0, 6),
    (day("2020-03"), day("2020-03-01"), 1, 3, 2, 90, 90, 90, None, 2),
    (day("2020-03"), day("2020-04-01"), 1, 1, 0, 70, 70, 70, None, 2),
]
SUMMARY_COLUMNS = [
    "snapshot",
    "date",
    "available",
    "total",
    "booked",
    "min_price",
    "max_price",
    "mean_price",
    "round(std_price, 6)",
    "total_accommodates",
]

EXPECTED_VINTAGE_REPORT = """year-month,2020-1,2020-2,2020-3
2020-1,4,,
2020-2,0,,
2020-3,1,,2
2020-4,,,0
"""


def files(city: str = "alpha") -> dict[str, str]:
    """Return the example's CSV contents, keyed by path relative to the download folder."""
    return {
        f"{city}/2020-01-listings.csv.gz": LISTINGS_CSV,
        f"{city}/2020-01-calendar.csv.gz": JANUARY_CALENDAR_CSV,
        f"{city}/2020-03-listings.csv.gz": LISTINGS_CSV,
        f"{city}/2020-03-calendar.csv.gz": MARCH_CALENDAR_CSV,
    }

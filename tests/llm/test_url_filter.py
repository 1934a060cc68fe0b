"""The learned part of the URL filter, on URLs that are not in its table."""

from pyspark.sql import functions as F

from starweave.llm import url_filter
from starweave.llm.labelled_urls import ORDINARY, UNWANTED

#: Invented or well-known addresses, labelled by hand for this test.
BLOCK = """
http://golden-casino-club.test/register http://mega-slots.test/en/play http://pokerbonus.test/tables
http://betting-king.test/odds/football http://casino-royal-spins.test/ http://jackpot-city-slots.test/promo
http://online-roulette.test/how-to-win http://viagra-express.test/order http://pills-without-prescription.test/
http://cheap-meds-online.test/cialis http://buy-xanax.test/ http://free-porn-tube.test/category/amateur
http://xxx-cams.test/girls http://nude-webcams.test/ http://sexdating.test/join http://adult-videos-xxx.test/watch
http://cash-loans-today.test/apply http://payday-loan-now.test/ http://double-your-bitcoin.test/
http://crackz-keygen.test/windows http://warezworld.test/download http://torrent-movies-free.test/
http://replica-handbags.test/shop http://buy-backlinks.test/packages http://claim-your-free-prize.test/winner
http://verify-account-login.test/confirm http://hobby-club.test/blog/cheap-viagra-pills
http://flower-shop.test/2021/online-casino-bonus http://judo-team.test/results/free-sex-videos
http://music-school.test/files/serial-keygen-crack.html
""".split()
ALLOW = """
http://www.bbc.co.uk/news/world https://www.linkedin.com https://data.gov.uk https://www.apache.org/licenses
https://www.stanford.edu/academics https://www.zeit.de/kultur/literatur https://www.lefigaro.fr/economie
https://www.abc.es/deportes/futbol https://www.who.int/health-topics/malaria https://www.metoffice.gov.uk/weather/forecast
https://www.britannica.com/biography/Ada-Lovelace https://www.khanacademy.org/math/algebra
https://www.rust-lang.org/learn https://pypi.org/project/numpy https://www.debian.org/releases/stable
https://www.middlesexhospital.test/visitors https://www.pharmacist-association.test/training
https://www.better-homes.test/bathrooms https://www.windowcleaner.test/prices https://www.gamesworkshop.test/painting
https://www.swimming-pool.test/timetable https://www.local-news.test/2022/03/council-meeting
https://www.bookshop.test/novels/new-releases https://www.museum-of-science.test/exhibitions
https://www.cathedral-choir.test/concerts https://www.hiking-trails.test/maps/lake-district
https://www.cheese-maker.test/our-story https://www.car-repair.test/brakes https://www.kindergarten.test/menu
https://www.tax-office.test/forms/income
""".split()


def test_precision_and_recall_on_other_urls(spark):
    assert not set(BLOCK + ALLOW) & set(UNWANTED + ORDINARY)
    pages = spark.createDataFrame(list(enumerate(BLOCK + ALLOW)), "page_id long, url string")
    rows = url_filter.filter_urls(pages, url_filter.labelled_urls(spark), rules={}).collect()
    blocked = {r.page_id for r in rows if r.verdict == "block"}
    right = sum(i < len(BLOCK) for i in blocked)
    assert right >= 0.9 * len(blocked) and right >= 0.9 * len(BLOCK)


def test_ngrams_have_their_widths(spark):
    row = spark.range(1).select(url_filter.ngrams(F.lit("abc"), (3, 4))).first()
    assert row[0] == [" ab", "abc", "bc ", " abc", "abc "]

import pytest

from feedloom import settings
from feedloom.session import build_session
from feedloom.sources.warehouse import Warehouse
from tests import odd_tables
from tests.comparing import ConcurrentQueryRunner, sample_folder

# The tests run many short jobs, which are faster without the JVM's optimizing JIT compiler and concurrent GC.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so use one with a large UTC offset.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # Some tests repeatedly delete shuffle output, causing many consecutive stage retries.
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session with very low size limits, so that small inputs exercise the large-input code paths."""
    session = spark.newSession()
    session.conf.set(settings.ROWS_PER_BLOCK.key, 9)
    session.conf.set(settings.ENTRIES_PER_SEGMENT.key, 3)
    session.conf.set(settings.MAX_BROADCAST_BYTES.key, 0)
    return session


@pytest.fixture(scope="session", params=["spark", "cramped_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["sample", "odd"])
def runs(request, spark, cramped_spark, odd_folder):
    """Yield a query runner for the sample tables (default settings) or the edge-case tables (low size limits)."""
    session, folder = (
        (spark, sample_folder("sf0.01"))
        if request.param == "sample"
        else (cramped_spark, odd_folder)
    )
    yield from _start_queries(request, session, folder)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_folder):
    yield from _start_queries(request, spark, empty_folder)


def _start_queries(request, session, folder):
    """Concurrently start the ``query`` of every selected test in the module that uses the requesting fixture."""
    tests = [test for test in request.session.items if test.module is request.module]
    with ConcurrentQueryRunner(session, folder) as runner:
        for test in tests:
            if (
                request.fixturename in test.fixturenames
                and "query" in test.callspec.params
            ):
                runner.start(test.callspec.params["query"])
        yield runner

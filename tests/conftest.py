import pytest

from funnelhouse.session import create_session_builder
from tests.awkward_data import generate_edge_case_tables, land_tables
from tests.support import LARGE_DATA_SETTINGS, get_sample_dir, settings

# Disable the JVM's optimising (C2) compiler: its overhead outweighs the gain on many tiny queries.
JVM_C1_ONLY_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        create_session_builder("funnelhouse-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_C1_ONLY_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return land_tables(
        generate_edge_case_tables(seed=1), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    empty_tables = {
        name: table.slice(0, 0)
        for name, table in generate_edge_case_tables(seed=1).items()
    }
    return land_tables(empty_tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def any_dir(request, spark, awkward_dir):
    """Parametrize a test over the sample data and the edge-case data with large-data settings."""
    if request.param == "sample":
        yield get_sample_dir("sf0.01")
    else:
        with settings(spark, LARGE_DATA_SETTINGS):
            yield awkward_dir

import os
import tempfile

import pytest

from wardwatch.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="wardwatch-ckpt-")
    s = build_session("local[4]", 8, extra={"spark.checkpoint.dir": ckpt,
                                            "spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture()
def hot(spark):
    """Treat any entity with more than 20 rows as hot, in chunks of about 7 rows."""
    spark.conf.set("wardwatch.hotEntityRows", "20")
    spark.conf.set("wardwatch.chunkRows", "7")
    yield
    spark.conf.unset("wardwatch.hotEntityRows")
    spark.conf.unset("wardwatch.chunkRows")

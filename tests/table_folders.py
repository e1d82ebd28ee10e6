import os


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of the tables at one scale, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)

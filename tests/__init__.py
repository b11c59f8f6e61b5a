"""Library test suite. The TEST_DATA_DIR environment variable points to the test data."""

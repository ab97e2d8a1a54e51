"""DataFrame operators that Spark does not provide, designed to tolerate heavy key skew."""

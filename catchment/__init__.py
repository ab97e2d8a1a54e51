"""Location visits, advertising audiences and household matching on Apache Spark."""

__version__ = "0.1.0"

"""Exceptions raised by PatronLens jobs."""


class PatronLensError(Exception):
    """Base class for all errors that this library raises explicitly."""


class MissingColumnError(PatronLensError):
    """An input is missing a required column."""


class DataQualityError(PatronLensError):
    """A strict run found invalid values that a lenient run would count and exclude."""


class FitError(PatronLensError):
    """A model has no rows to learn from, or its fit did not converge."""


class ConfigurationError(PatronLensError):
    """The Spark session or a configuration table is misconfigured for the job."""


class StoreError(PatronLensError):
    """The requested data is missing from an output location, or a concurrent run published there first."""

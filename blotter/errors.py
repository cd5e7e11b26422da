"""Custom exceptions raised by the library."""


class BlotterError(Exception):
    """Base class for all library exceptions."""


class ConfigurationError(BlotterError):
    """A required setting or argument is missing or invalid."""


class DataQualityError(BlotterError):
    """The input data violates a constraint that the step depends on."""


class NotFoundError(BlotterError):
    """A required snapshot, dataset or model does not exist."""

"""Validation of job settings, run before any data is read or written."""


class SettingError(ValueError):
    """Raised when a job's settings are invalid."""


def require_settings(**settings: object) -> None:
    """Raise ``SettingError`` if any settings are missing or blank, listing all of them."""
    missing = [
        name
        for name, value in settings.items()
        if value is None or not str(value).strip()
    ]
    if missing:
        raise SettingError(f"required setting is empty: {', '.join(missing)}")

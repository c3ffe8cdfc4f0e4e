"""Parse specs stored as one YAML file per source, an alternative to the three spec tables.

    source_name: downtime_log
    kind: excel
    owner: Site logistics
    expected_tabs: [IT, NL, SG]
    expected_columns: [Event ID, "Downtime: Duration", "Downtime: Unit"]
    natural_key: [Event ID]
    unit_field: "Downtime: Unit"
    units: {hours: 1, days: 24}
    fields:
      - {name: Event ID, dtype: str}
      - {name: "Downtime: Duration", dtype: float, min_value: 0, max_value: 744}
      - {name: "Downtime: Unit", dtype: str}

Keys are the attributes of `SourceSpec` and `FieldSpec`, or their aliases in `KEY_ALIASES`. Unknown
keys are rejected so that a misspelled rule is not silently skipped. The only exception is the `api`
section, which is reserved for other tools.
"""

from __future__ import annotations

import dataclasses

from loadsluice.specs import CSV, FieldSpec, SourceSpec, SpecError

# Maps YAML key aliases to spec attribute names.
KEY_ALIASES = {
    "kind": "source_kind",
    "owner": "owner_team",
    "expected_countries": "expected_tabs",
    "name": "field_name",
    "nullable": "is_nullable",
    "required": "is_required",
    "start": "slice_start",
    "length": "slice_length",
    "pattern": "slice_pattern",
}
REQUIRED_KEYS = {
    "source_name",
    "source_kind",
    "expected_columns",
    "fields",
    "natural_key",
}
EXTERNAL_SECTION = "api"


def parse_spec_file(name: str, text: str) -> SourceSpec:
    """Parse YAML `text` into a spec. Raise SpecError with the file's `name` if it is invalid."""
    config = _entries(name, text)
    config.pop(EXTERNAL_SECTION, None)
    known_keys = {attribute.name for attribute in dataclasses.fields(SourceSpec)}
    key_problems = {
        "missing_key": REQUIRED_KEYS - config.keys(),
        "unknown_key": config.keys() - known_keys,
    }
    errors = [
        SpecError(f"{problem} {sorted(map(str, keys))}", [problem])
        for problem, keys in key_problems.items()
        if keys
    ]
    # Fill missing keys with placeholders so that other errors are reported in the same pass.
    placeholders = dict.fromkeys(REQUIRED_KEYS, ()) | {
        "source_name": name,
        "source_kind": CSV,
    }
    config = placeholders | {key: config[key] for key in known_keys & config.keys()}
    try:
        config["fields"] = tuple(
            FieldSpec(**_normalize_attributes(field)) for field in config["fields"]
        )
        (spec := SourceSpec(**config)).check()
    except SpecError as error:
        errors += [] if errors and error.problems == ["inconsistent"] else [error]
    except (AttributeError, TypeError) as error:
        errors.append(SpecError(repr(error), ["malformed"]))
    if errors:
        problems = (problem for error in errors for problem in error.problems)
        raise SpecError(
            f"{name} is no source spec: {'; '.join(map(str, errors))}", problems
        )
    return spec


def _entries(name: str, text: str) -> dict:
    """Load YAML `text` into a dict keyed by attribute name. Null values are treated as missing."""
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError("reading YAML specs needs the package PyYAML") from error
    try:
        return _normalize_attributes(yaml.safe_load(text))
    except (yaml.YAMLError, AttributeError) as error:
        raise SpecError(
            f"{name} is no source spec: {error!r}", ["malformed"]
        ) from error


def _normalize_attributes(entries: dict) -> dict:
    return {
        KEY_ALIASES.get(key, key): tuple(value) if isinstance(value, list) else value
        for key, value in entries.items()
        if value is not None
    }

import pytest

from sigsieve.config import (
    BTAG_QUANTILE_FEATURES,
    BoostingSettings,
    Config,
    ConfigError,
)


def test_config_round_trips_through_json():
    config = Config(
        drop_variables=BTAG_QUANTILE_FEATURES,
        entry_limit=5,
        boosting=BoostingSettings(patience=None, eta=0.1),
    )
    assert Config.from_json(config.to_json()) == config


def test_omitted_settings_use_defaults():
    defaults = Config(boosting=BoostingSettings(n_rounds=10))
    config = Config.from_json(
        '{"boosting": {"max_depth": 3}, "drop_variables": ["m_t"]}', defaults
    )
    assert (
        config.boosting.n_rounds,
        config.boosting.max_depth,
        len(config.inputs),
    ) == (10, 3, 34)


@pytest.mark.parametrize(
    "text, problem",
    [
        ('{"drop_variables": ["ptj9"]}', "ptj9"),
        ('{"drop_variables": "m_t"}', "wrong type"),
        ('{"boosting": {"depth": 3}}', "unknown settings: depth"),
        ('{"boosting": {"max_depth": 40}}', "max_depth"),
        ('{"boosting": {"eta": "fast"}}', "malformed"),
        ('{"net": {"weighting": "event"}}', "weighting"),
        ("[1]", "expected an object"),
        ("{", "malformed"),
    ],
)
def test_invalid_config_raises_descriptive_error(text, problem):
    with pytest.raises(ConfigError, match=problem):
        Config.from_json(text)

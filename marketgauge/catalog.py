"""Registry of the jobs that run on a data directory, grouped by category."""

from __future__ import annotations

from marketgauge.plans.geography.areas import (
    area_centroids,
    county_neighbours,
    county_score_fill,
    spherical_feature_measures,
    weak_county_regions,
)
from marketgauge.plans.geography.outlines import dissolve_boundaries
from marketgauge.plans.geography.places import (
    county_score_map,
    market_county_check,
    nearest_functional_market,
    score_surface,
)
from marketgauge.plans.intake.cleaning import cleaned_market_score, cleaning_log_merge
from marketgauge.plans.intake.column_types import survey_csv_schemas
from marketgauge.plans.intake.publishing import publish_score_history
from marketgauge.plans.intake.uploads import score_survey_files, survey_csv_load
from marketgauge.plans.maps.adapted import adapted_country_maps
from marketgauge.plans.maps.atlas import survey_to_map_tables
from marketgauge.plans.maps.base import (
    base_map_layers,
    neighbour_label_points,
    state_map_sheets,
)
from marketgauge.plans.maps.label_layout import map_label_placement
from marketgauge.plans.maps.legends import map_legends
from marketgauge.plans.maps.national import national_score_maps
from marketgauge.plans.maps.notes import balanced_text_wrap
from marketgauge.plans.maps.pages import state_score_atlas
from marketgauge.plans.maps.parts import cropped_polygon_parts
from marketgauge.plans.maps.points import (
    market_points,
    overall_score_map,
    pillar_score_maps,
    score_fill_colours,
)
from marketgauge.plans.maps.scale_bars import map_scale_bars
from marketgauge.plans.maps.wraparound import (
    globe_label_points,
    wraparound_base_map,
    wraparound_state_sheets,
)
from marketgauge.plans.models.fake_risk import fake_interview_risk
from marketgauge.plans.models.forecast import score_forecast
from marketgauge.plans.models.imputation import price_imputation
from marketgauge.plans.models.shortage_risk import shortage_risk_model
from marketgauge.plans.models.suspects import suspect_interview_model
from marketgauge.plans.models.typology import market_typology
from marketgauge.plans.prices.changes import (
    chained_price_index,
    price_integration,
    price_spike_alerts,
)
from marketgauge.plans.prices.levels import (
    basket_cost,
    market_price_levels,
    price_outliers,
    wholesale_retail_margin,
)
from marketgauge.plans.quality.answers import (
    copied_interviews,
    missing_score_causes,
    survey_column_profile,
    survey_rule_violations,
)
from marketgauge.plans.quality.fieldwork import (
    callback_sample,
    enumerator_quality,
    interview_gps_check,
    survey_coverage,
)
from marketgauge.plans.quality.names import unmatched_market_suggestions
from marketgauge.plans.reports.published import (
    admin_score_rollup,
    market_ranking,
    published_score_audit,
    score_trends,
)
from marketgauge.plans.reports.robustness import (
    indicator_correlations,
    learned_pillar_weights,
    score_bootstrap_intervals,
    weight_sensitivity,
)
from marketgauge.plans.reports.sketches import (
    approx_price_quantiles,
    approx_vendor_counts,
)
from marketgauge.plans.scoring.configured import configured_indicators
from marketgauge.plans.scoring.explanations import (
    interview_influence,
    score_change_drivers,
)
from marketgauge.plans.scoring.history import round_score_backfill, round_score_upsert
from marketgauge.plans.scoring.indicators import (
    access_physical,
    access_roads,
    access_safety,
    access_social,
    afford_finance,
    afford_price,
    afford_price_volatility,
    availability_points,
    indicator_table,
    infra_facilities,
    infra_payment,
    infra_storage,
    pillar_accessibility,
    pillar_affordability,
    pillar_availability,
    pillar_infrastructure,
    pillar_resilience,
    resilience_restock,
    resilience_supplier_diversity,
    resilience_supply_chain,
)
from marketgauge.plans.scoring.items import (
    answer_option_shares,
    item_observations,
    market_item_availability,
    market_item_prices,
    market_item_stock,
    national_median_prices,
    vendor_stock_scores,
)
from marketgauge.plans.scoring.markets import (
    answered_only_market_score,
    documented_method_score,
    market_score,
    pooled_area_scores,
    rolling_quarter_scores,
)
from marketgauge.plans.shortages.patterns import joint_shortages, shortage_spells
from marketgauge.streaming.intake import (
    CorrectionMatches,
    ItemRegister,
    LatestInterviews,
    UploadStream,
    stream_correction_match,
    stream_csv_uploads,
    stream_item_register,
    stream_latest_interviews,
)
from marketgauge.streaming.monitoring import (
    DailyIntake,
    FieldworkSessions,
    ShortageAlerts,
    stream_daily_intake,
    stream_fieldwork_sessions,
    stream_shortage_alerts,
)
from marketgauge.streaming.scores import (
    RoundScores,
    RunningPillars,
    stream_round_scores,
    stream_running_pillars,
)

JOBS_BY_CATEGORY = {
    "scoring": (
        market_score,
        answered_only_market_score,
        documented_method_score,
        pooled_area_scores,
        rolling_quarter_scores,
        access_physical,
        access_roads,
        access_social,
        access_safety,
        availability_points,
        afford_price,
        afford_finance,
        afford_price_volatility,
        resilience_restock,
        resilience_supplier_diversity,
        resilience_supply_chain,
        infra_facilities,
        infra_storage,
        infra_payment,
        indicator_table,
        pillar_accessibility,
        pillar_availability,
        pillar_affordability,
        pillar_resilience,
        pillar_infrastructure,
        configured_indicators,
        round_score_backfill,
        round_score_upsert,
        score_change_drivers,
        interview_influence,
        item_observations,
        vendor_stock_scores,
        market_item_availability,
        national_median_prices,
        market_item_prices,
        market_item_stock,
        answer_option_shares,
    ),
    "intake": (
        cleaning_log_merge,
        cleaned_market_score,
        survey_csv_load,
        survey_csv_schemas,
        score_survey_files,
        publish_score_history,
    ),
    "maps": (
        survey_to_map_tables,
        base_map_layers,
        neighbour_label_points,
        state_map_sheets,
        market_points,
        overall_score_map,
        pillar_score_maps,
        map_legends,
        map_label_placement,
        adapted_country_maps,
        score_fill_colours,
        cropped_polygon_parts,
        map_scale_bars,
        balanced_text_wrap,
        wraparound_base_map,
        wraparound_state_sheets,
        globe_label_points,
        state_score_atlas,
        national_score_maps,
    ),
    "quality": (
        survey_column_profile,
        survey_rule_violations,
        missing_score_causes,
        copied_interviews,
        enumerator_quality,
        survey_coverage,
        interview_gps_check,
        callback_sample,
        unmatched_market_suggestions,
    ),
    "prices": (
        chained_price_index,
        price_spike_alerts,
        price_integration,
        price_outliers,
        basket_cost,
        wholesale_retail_margin,
        market_price_levels,
    ),
    "shortages": (
        shortage_spells,
        joint_shortages,
    ),
    "reports": (
        published_score_audit,
        admin_score_rollup,
        market_ranking,
        score_trends,
        weight_sensitivity,
        indicator_correlations,
        learned_pillar_weights,
        score_bootstrap_intervals,
        approx_price_quantiles,
        approx_vendor_counts,
    ),
    "geography": (
        area_centroids,
        spherical_feature_measures,
        county_neighbours,
        dissolve_boundaries,
        weak_county_regions,
        county_score_fill,
        market_county_check,
        county_score_map,
        nearest_functional_market,
        score_surface,
    ),
    "models": (
        score_forecast,
        price_imputation,
        shortage_risk_model,
        suspect_interview_model,
        fake_interview_risk,
        market_typology,
    ),
    "streaming": (
        stream_csv_uploads,
        stream_item_register,
        stream_latest_interviews,
        stream_correction_match,
        stream_daily_intake,
        stream_shortage_alerts,
        stream_fieldwork_sessions,
        stream_round_scores,
        stream_running_pillars,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs}

# Streaming job classes by name, for running against a live input directory.
STREAMS = {
    "stream_csv_uploads": UploadStream,
    "stream_item_register": ItemRegister,
    "stream_latest_interviews": LatestInterviews,
    "stream_correction_match": CorrectionMatches,
    "stream_daily_intake": DailyIntake,
    "stream_shortage_alerts": ShortageAlerts,
    "stream_fieldwork_sessions": FieldworkSessions,
    "stream_round_scores": RoundScores,
    "stream_running_pillars": RunningPillars,
}

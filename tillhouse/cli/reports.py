"""Registry of the read-only checks, analyses and models run by ``tillhouse report``."""

from tillhouse.analytics import customers, duplicates, estimates, sales
from tillhouse.learning import categories, demand, ratings, recommendations, segments
from tillhouse.plans import leaders
from tillhouse.quality import landing, reconciliation, resends, star

REPORTS = {
    "repeated-files": resends.copied_files,
    "column-profile": landing.column_profile,
    "refused-values": landing.refused_values,
    "attribute-conflicts": landing.member_conflicts,
    "repeated-sales": landing.copied_rows,
    "rare-spellings": landing.rare_spellings,
    "changed-resends": resends.ignored_changes,
    "model-differences": reconciliation.category_differences,
    "dimension-sizes": estimates.dimension_sizes,
    "customer-groups": duplicates.customer_groups,
    "supplier-groups": duplicates.supplier_groups,
    "unique-keys": star.unique_keys,
    "references": star.references,
    "missing-values": star.missing_values,
    "top-products": leaders.leading_products,
    "top-customers": leaders.leading_customers,
    "top-stores": leaders.leading_stores,
    "top-suppliers": leaders.leading_suppliers,
    "top-rated": leaders.best_rated_products,
    "leader-boards": leaders.published_boards,
    "monthly-trend": sales.monthly_trend,
    "category-leaders": sales.category_leaders,
    "store-rollup": sales.store_rollup,
    "seller-ranking": sales.seller_ranking,
    "pet-purchases": sales.pet_purchases,
    "cohort-retention": customers.cohort_retention,
    "bought-together": customers.bought_together,
    "monthly-customers": estimates.monthly_customers,
    "check-quantiles": estimates.check_quantiles,
    "rating-lines": ratings.rating_sales_lines,
    "proposed-categories": categories.proposed_categories,
    "segments": segments.customer_segments,
    "demand-forecast": demand.demand_forecast,
    "demand-backtest": demand.demand_backtest,
    "suggestions": recommendations.suggestions,
}

"""The expected output schema of each job, as a DDL string."""

EXPECTED_SCHEMAS = {
    "approx_distinct_keys": """source_name string, grain string, period_no int, n_rows bigint,
        approx_keys bigint""",
    "approx_placeholder_keys": """source_name string, record_key string, n_source_rows bigint,
        approx_rows bigint""",
    "approx_value_quantiles": """source_name string, tab_name string, probability double,
        n_values bigint, min_seen double, max_seen double, approx_value double""",
    "audit_sample": """load_id bigint, source_name string, tab_name string, row_no bigint,
        record_key string, ticket string, weight double""",
    "catalog_dump_intake": """load_id bigint, accepted boolean, n_records bigint, n_failing bigint,
        failed array<string>, rate_total double""",
    "check_spec_files": """source_name string, draft string, problems array<string>,
        window_hours double, n_late bigint""",
    "claim_records": """load_id bigint, row_idx bigint, line_no bigint, claim_ref string,
        vendor_code string, plant string, amount_cents double, status_code string,
        record_cycle double, well_formed boolean""",
    "claims_ledger_merge": """division_id bigint, claim_ref string, vendor_code string,
        plant string, amount_cents bigint, status_code string, first_cycle int, last_cycle int,
        last_load_id bigint""",
    "claims_vendor_check": """division_id bigint, claim_ref string, vendor_code string,
        amount_cents bigint, status_code string, last_cycle int, problem string,
        vendor_status string""",
    "clean_loads_held": """cycle_no int, n_clean bigint, n_held bigint, held_pct double,
        held_by array<string>""",
    "compact_lakehouse": """stage string, source_name string, cycle_no int, n_rows bigint,
        n_loads bigint, total double""",
    "complaint_mix": """cycle_no int, plant string, category string, n_complaints bigint,
        n_low bigint, n_medium bigint, n_high bigint, n_other bigint, share_pct double""",
    "copied_tabs": """source_name string, load_id bigint, tab_name string, other_load_id bigint,
        other_tab_name string, similarity double""",
    "defect_risk_model": "load_id bigint, division_id bigint, cycle_no int, risk double",
    "defect_scoreboard": """defect_type string, n_loads bigint, n_caught bigint,
        n_held_otherwise bigint, n_published bigint, caught_pct double""",
    "directory_column_matching": """load_id bigint, col_no int, header_name string, n_values bigint,
        predicted_field string""",
    "directory_records": """load_id bigint, row_idx bigint, vendor_id string, vendor_name string,
        tax_id string, status string, record_cycle double, region string""",
    "disagreement_false_positives": """cycle_no int, n_clean bigint, n_flagged bigint,
        n_disagreements bigint, total_difference bigint""",
    "double_billed_claims": """division_id bigint, claim_ref string, original_ref string,
        vendor_code string, plant string, amount_cents bigint, first_cycle int, n_claims bigint""",
    "dropped_corrections": """load_id bigint, source_name string, division_id bigint, cycle_no int,
        reason string, ingested_load_id bigint, n_rows bigint, first_landed_at timestamp""",
    "expected_totals_model": """division_id bigint, source_name string, plant string, cycle_no int,
        actual_total double, expected_total double""",
    "explain_findings": """load_id bigint, source_name string, tab_name string, row_idx bigint,
        field_name string, check_name string, found_text string, bound double, measured double,
        expected array<string>, message string""",
    "extract_records": """load_id bigint, source_name string, row_idx bigint, plant string,
        month_no double, total double""",
    "failing_checks": """load_id bigint, source_name string, tab_name string, row_idx bigint,
        field_name string, check_name string, message string""",
    "gate_landed_files": """load_id bigint, division_id bigint, cycle_no int, n_files int,
        published boolean, n_failing bigint, failed array<string>""",
    "gate_loads": """load_id bigint, division_id bigint, cycle_no int, published boolean,
        n_sources int, n_failing bigint, failed array<string>""",
    "gated_incremental_load": """load_id bigint, division_id bigint, cycle_no int, result string,
        n_failing bigint, watermark int""",
    "header_drift_history": """load_id bigint, division_id bigint, previous_load_id bigint,
        header array<string>, added array<string>, removed array<string>, reordered boolean,
        tolerated boolean""",
    "incremental_ingest": """delivery_id bigint, load_id bigint, division_id bigint,
        source_name string, cycle_no int, result string, rows_new bigint, watermark int""",
    "landing_folder_scan": """load_id bigint, source_name string, n_bytes bigint, n_records bigint,
        n_failing bigint""",
    "late_deliveries": """division_id bigint, cycle_no int, source_name string, arrival string,
        due_at timestamp, first_landed_at timestamp, hours_late double""",
    "load_audit": """load_id bigint, audit_table string, cycle_no int, n_sources int,
        n_failing bigint, decided_at timestamp""",
    "measure_rollup": """grain string, division_id bigint, report_year int, plant string,
        shipped_kg double, returns_l double, downtime_hours double, shipment_rows bigint,
        return_rows bigint, downtime_rows bigint, complaint_rows bigint, distinct_orders bigint,
        return_rate_pct double""",
    "measure_trends": """division_id bigint, cycle_no int, report string, measure string,
        plant string, measure_value double, previous_value double, year_ago_value double,
        mean_3 double""",
    "misfiled_rows": """load_id bigint, source_name string, tab_name string, row_no bigint,
        cycle_no int, record_key string, plant string, month_no double, wrong_plant boolean,
        wrong_month boolean""",
    "onboard_source": """load_id bigint, published boolean, n_failing bigint,
        n_extract_findings bigint, n_mismatches bigint, stored_hours double""",
    "payload_signatures": """load_id bigint, source_name string, n_rows bigint, signature string,
        first_load_id bigint""",
    "publication_gaps": """division_id bigint, first_cycle int, last_cycle int,
        n_held_cycles bigint, n_unsent_cycles bigint""",
    "publish_lakehouse": """division_id bigint, cycle_no int, source_name string, load_id bigint,
        n_rows bigint, total double""",
    "publish_restart": "run_no int, source_name string, n_rows bigint, n_loads bigint",
    "published_as_of": """as_of timestamp, cycle_no int, source_name string, n_divisions bigint,
        n_rows bigint, total double""",
    "published_reports": """division_id bigint, cycle_no int, report string, measure string,
        plant string, published_value double, raw_value double, is_current boolean""",
    "quarantine_causes": """source_name string, check_name string, field_name string,
        n_findings bigint, n_loads bigint, n_divisions bigint, n_sole_cause bigint,
        cause_rank int""",
    "quarantine_resolution": """load_id bigint, division_id bigint, cycle_no int,
        fixed_by_load_id bigint, hours_to_fix double, n_held_between bigint,
        fallback_load_id bigint""",
    "rate_catalog_changes": """division_id bigint, cycle_no int, rate_id string, previous_cycle int,
        change_kind string, vendor_code string, labor_category string, old_rate double,
        new_rate double""",
    "rate_catalog_pull": """load_id bigint, pull_status string, stop_cursor bigint, n_pages bigint,
        n_records bigint, n_requests bigint, n_throttled bigint""",
    "rate_records": """load_id bigint, row_idx bigint, rate_id string, vendor_code string,
        labor_category string, hourly_rate_usd double, record_cycle double, updated_at string""",
    "read_published_quarter": """load_id bigint, tab_name string, row_no bigint, division_id bigint,
        cycle_no int, order_id string, amount double, unit string, shipped_kg double""",
    "reconcile_totals": """load_id bigint, source_name string, tab_name string, sheet_total double,
        sor_total double, pct_diff double, outcome string""",
    "reconciliation_blind_spots": """load_id bigint, source_name string, plant string,
        blind_spot string, sheet_total double, sor_total double""",
    "rejected_rows_export": """load_id bigint, source_name string, tab_name string, row_no bigint,
        owner_team string, raw_cells array<string>, reasons array<string>""",
    "release_quarantine": """load_id bigint, division_id bigint, cycle_no int, n_failing bigint,
        outcome string, live_load_id bigint, n_live_rows bigint""",
    "render_reports": """load_id bigint, report string, measure string, plant string,
        measure_value double""",
    "report_disagreements": """load_id bigint, plant string, performance_value bigint,
        quality_value bigint, difference bigint, null_key_rows bigint, repeated_key_rows bigint,
        explanation string""",
    "restated_measures": """load_id bigint, report string, measure string, plant string,
        division_id bigint, cycle_no int, previous_load_id bigint, restated_at timestamp,
        old_value double, new_value double""",
    "resubmission_diff": """load_id bigint, source_name string, tab_name string, record_key string,
        previous_load_id bigint, change_kind string, n_before bigint, n_after bigint""",
    "resubmission_lineage": """load_id bigint, root_load_id bigint, depth int, family_size bigint,
        is_replaced boolean""",
    "retract_loads": """division_id bigint, cycle_no int, source_name string, old_load_id bigint,
        new_load_id bigint, n_rows bigint, total double""",
    "reused_keys": """division_id bigint, source_name string, clean_key string, n_rows bigint,
        n_places bigint, n_spellings bigint, first_cycle int, last_cycle int""",
    "sheet_headers": """load_id bigint, source_name string, tab_name string, header array<string>,
        is_expected boolean, is_readable boolean""",
    "sheet_records": """load_id bigint, source_name string, tab_name string, row_no bigint,
        row_idx bigint, record_key string, plant string, month_no double, amount double,
        unit string, canonical double, category string, severity string""",
    "source_freshness": """division_id bigint, source_name string, last_landed_at timestamp,
        age_hours double, longest_silence_hours double, stale_hours double, is_stale boolean""",
    "source_register": """source_name string, field_name string, source_kind string,
        owner_team string, natural_key array<string>, watermark_column string,
        refresh_window_hours int, late_arrival_window_hours int, dtype string, is_nullable boolean,
        min_value double, max_value double, n_records bigint, n_blank bigint, n_not_number bigint,
        min_seen double, max_seen double""",
    "source_scorecard": """source_name string, cycle_no int, owner_team string, n_loads bigint,
        n_failed bigint, n_findings bigint, first_pass_pct double""",
    "spec_change_backtest": """load_id bigint, flip string, n_failing_before bigint,
        n_failing_after bigint""",
    "stream_claim_intake": """load_id bigint, n_staged bigint, n_misaligned bigint,
        n_out_of_range bigint, staged_cents bigint""",
    "stream_daily_arrivals": """source_name string, day_start timestamp, n_deliveries bigint,
        n_late bigint""",
    "stream_duplicate_alerts": """load_id bigint, source_name string, tab_name string,
        record_key string, n_rows bigint, first_row_no bigint, last_row_no bigint,
        conflicting boolean""",
    "stream_gate": """load_id bigint, division_id bigint, cycle_no int, published boolean,
        n_failing bigint, is_live boolean""",
    "stream_ingest": """division_id bigint, source_name string, watermark int, n_ingested bigint,
        n_no_op bigint, rows_ingested bigint""",
    "stream_load_completeness": """load_id bigint, first_at timestamp, n_sources int,
        complete_at timestamp, missing_at_deadline array<string>, load_state string""",
    "stream_plant_totals": """load_id bigint, source_name string, tab_name string, n_rows bigint,
        n_unconverted bigint, total double""",
    "stream_reconciliation": """load_id bigint, source_name string, tab_name string,
        sheet_total double, sor_total double, pct_diff double, alert boolean""",
    "suggested_bounds": """division_id bigint, source_name string, n_values bigint, n_kept bigint,
        suggested_min double, suggested_max double""",
    "tolerance_sweep": """source_name string, tolerance_pct double, n_compared bigint,
        n_mismatches bigint, n_loads bigint""",
    "top_vendors_by_spend": """division_id bigint, report_year int, vendor_rank int,
        vendor_code string, vendor_name string, n_claims bigint, paid_cents bigint,
        share_pct double""",
    "unit_prediction": """load_id bigint, source_name string, tab_name string, row_no bigint,
        amount double, unit string, predicted_unit string, confidence double""",
    "unit_slip_candidates": """load_id bigint, source_name string, tab_name string, row_no bigint,
        suggested_unit string, record_key string, amount double, unit string,
        corrected_total double, sor_total double""",
    "unknown_units": """source_name string, unit string, n_rows bigint, n_loads bigint,
        suggested_unit string, lost_total double""",
    "validate_claims": """load_id bigint, source_name string, row_idx bigint, field_name string,
        check_name string""",
    "validate_directory": """load_id bigint, source_name string, row_idx bigint, field_name string,
        check_name string""",
    "validate_extracts": """load_id bigint, source_name string, row_idx bigint, field_name string,
        check_name string""",
    "validate_rates": """load_id bigint, source_name string, row_idx bigint, field_name string,
        check_name string""",
    "validate_workbooks": """load_id bigint, source_name string, tab_name string, row_idx bigint,
        field_name string, check_name string""",
    "value_drift": """source_name string, tab_name string, cycle_no int, n_values bigint,
        n_baseline bigint, distance double""",
    "value_outliers": """load_id bigint, source_name string, tab_name string, row_no bigint,
        record_key string, canonical double, typical double, spread double, score double""",
    "vendor_history": """division_id bigint, vendor_id string, from_cycle int, to_cycle int,
        vendor_name string, tax_id string, status string""",
    "vendor_identity_groups": """division_id bigint, vendor_id string, group_tax_id string,
        n_entries bigint, n_divisions bigint, n_tax_ids bigint""",
    "vendor_master_upsert": """division_id bigint, vendor_id string, vendor_name string,
        tax_id string, status string, region string, last_cycle int, last_load_id bigint,
        is_listed boolean""",
    "watermark_upsert": """division_id bigint, source_name string, last_watermark int,
        last_result string, last_row_count bigint, last_load_id bigint, last_content_hash string,
        updated_at timestamp""",
    "xlsx_cells": """file_id bigint, tab_name string, row_no int, col_no int, cell_type string,
        cell_text string, merge_rows int, merge_cols int""",
    "xlsx_date_cells": """file_id bigint, n_date_cells bigint, accepted boolean, n_failing bigint,
        failed array<string>, canonical_total double""",
    "xlsx_file_gate": """file_id bigint, source_name string, accepted boolean, n_records bigint,
        n_failing bigint, failed array<string>, canonical_total double""",
}

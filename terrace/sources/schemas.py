"""Declared schemas of the current feed and of the stored tables."""

FEED = """
    VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count double, trip_distance double, RatecodeID bigint, store_and_fwd_flag string,
    PULocationID bigint, DOLocationID bigint, payment_type bigint,
    fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double,
    improvement_surcharge double, total_amount double, congestion_surcharge double, Airport_fee double,
    source_month string
"""

BRONZE = """
    vendor_id bigint, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz,
    passenger_count double, trip_distance double, rate_code_id bigint, store_and_fwd_flag string,
    pickup_location_id bigint, dropoff_location_id bigint, payment_type bigint,
    fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double,
    improvement_surcharge double, total_amount double, congestion_surcharge double, airport_fee double,
    _source_uri string, _run_id string, _ingested_at timestamp_ntz, _partition_month string
"""

SILVER = """
    vendor_id int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz,
    passenger_count int, trip_distance double, rate_code_id bigint, store_and_fwd_flag string,
    pickup_location_id bigint, dropoff_location_id bigint, payment_type bigint,
    fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double,
    improvement_surcharge double, total_amount double, congestion_surcharge double, airport_fee double,
    _source_uri string, _run_id string, _ingested_at timestamp_ntz, _partition_month string,
    _silver_run_id string, _silver_at timestamp_ntz
"""

CORRECTIONS = """
    change_id bigint, changed_at timestamp_ntz, change_kind string, _partition_month string,
    vendor_id int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz,
    pickup_location_id bigint, dropoff_location_id bigint,
    passenger_count int, trip_distance double, fare_amount double, total_amount double, note string
"""

ZONES = "location_id bigint, zone_name string, district string"

DECLARED_CHECKS = "check_id bigint, check_kind string, column_name string, lo double, hi double, max_rate double"

SNAPSHOTS = """
    snapshot_id bigint, parent_id bigint, table_name string, committed_at timestamp_ntz,
    commit_kind string, added_rows bigint, removed_rows bigint, data_files array<string>
"""

FILE_LISTING = (
    "file_path string, table_name string, size_bytes bigint, modified_at timestamp_ntz"
)

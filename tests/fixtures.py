"""Small hand-built logs with the edge cases the operators must handle.

All records here are made up for the tests, including the deliberately
malformed payloads.
"""

# Measurement records (seq, key, payload); None is a null key or payload.
READINGS = [
    (1, "VA000001", '{"code":"VA000001","type_measuring":"Q","measuring":1.9,"date_measuring":"2020-08-01T10:00:00Z"}'),
    (2, "VA000001", '{"code":"VA000001","type_measuring":"Q","measuring":2.9,"date_measuring":"2020-08-01T09:00:00Z"}'),
    (3, "VA000001", '{"code":"VA000001","type_measuring":"Q","measuring":-2.9,"date_measuring":"2020-08-01T11:00:00.123999Z"}'),
    (4, "VA000002", '{"code":"VA000001","type_measuring":"Q","measuring":"7.9","date_measuring":"2020-08-01T10:00:00.5Z"}'),
    (5, "VA000002", '{"code":"VA000002","type_measuring":"Q","measuring":null,"date_measuring":"2020-08-01T10:00:01Z"}'),
    (6, None, '{"code":"RB000010","type_measuring":"Q","measuring":50,"date_measuring":"2020-08-01T10:00:00Z"}'),
    (7, "RB000099", '{"code":"RB000099","type_measuring":"Q","measuring":true,"date_measuring":"1969-12-31T23:59:59Z"}'),
    (8, "RB000010", '{"code":"RB000010","type_measuring":"pH","measuring":7.0}'),
    (9, "RB000010", '{"code":"RB000010","type_measuring":"pH","measuring":7.01,"probe":"b"}'),
    (10, "RB000010", '{"code":"RB000010","type_measuring":"Ph","measuring":9}'),
    (11, "RB000010", '{"code":"RB000010","type_measuring":"pH","measuring":"8.5"}'),
    (12, "RB000010", '{"code":"RB000010","type_measuring":"pH","measuring":"NaN"}'),
    (13, "RB000010", '{"code":"RB000010","type_measuring":"q"}'),
    (14, "RB000010", '{"code":"RB000010","type_measuring":null}'),
]

# Records the application cannot process, with the reason each one gets.
INVALID_READINGS = [
    (101, "VA000001", "{not json", "bad_json"),
    (102, "VA000001", None, "null_value"),
    (103, "VA000001", '{"code":"VA000001","measuring":1}', "no_type"),
    (104, "VA000001", '{"type_measuring":"pH"}', "no_value"),
    (105, "VA000001", '{"type_measuring":"Q","date_measuring":"2020-08-01T10:00:00Z"}', "no_value"),
    (106, "VA000001", '{"type_measuring":"Q","measuring":1}', "no_time"),
    (107, "VA000001", '{"type_measuring":"Q","measuring":1,"date_measuring":"2020-08-01"}', "bad_time"),
    (108, "VA000001", '{"type_measuring":"Q","measuring":1,"date_measuring":"2020-08-01T10:00:00Z"}}', "bad_json"),
    (109, "VA000001", '{"type_measuring":"Q","measuring":1,"date_measuring":"2020-08-01T10:00:00Z"}]', "bad_json"),
    (110, "VA000001", "{'type_measuring':'Q'}", "bad_json"),
    (111, "VA000001", '{"type_measuring":"Q","measuring":1,}', "bad_json"),
    (112, "VA000001", '[{"type_measuring":"pH","measuring":8}]', "bad_json"),
    (113, "VA000001", '{"type_measuring":"Q","measuring":1,"date_measuring":null}', "bad_time"),
    (114, "VA000001", '{"a":1},{"b":2}', "bad_json"),
]

# Expected running balance rows: seq, code, count, measuring, date_measuring.
RUNNING = [
    (1, "VA000001", 1, 1, "2020-08-01T10:00:00Z"),
    (2, "VA000001", 2, 3, "2020-08-01T10:00:00Z"),
    (3, "VA000001", 3, 1, "2020-08-01T11:00:00.123Z"),
    (4, "VA000002", 1, 7, "2020-08-01T10:00:00.500Z"),
    (5, "VA000002", 2, 7, "2020-08-01T10:00:01Z"),
    (7, "RB000099", 1, 1, "1970-01-01T00:00:00Z"),
]

# Registry records (seq, key, payload).
REGISTRY = [
    (1, "VA000001", '{"code":"VA000001","latitude":"12.5000001","longitude":"-45.2500002"}'),
    (2, "VA000002", '{"code":"VA000002","latitude":"12.7500003","longitude":"-45.5000004"}'),
    (3, "RB000010", '{"code":"RB000010","latitude":"13.1000005","longitude":"-46.1000006"}'),
    (4, None, '{"code":"VA000001","latitude":"12.6000000","longitude":"-45.3000000","name":"moved"}'),
    (5, "VA000002", '{"code":"VA000002","latitude":"12.7500003"}'),
    (6, "RB000099", '{"latitude":"1","longitude":"2"}'),
]

GEO_DOCUMENTS = {
    "VA000001": '{"code":"VA000001","count":3,"measuring":1,"date_measuring":"2020-08-01T11:00:00.123Z",'
            '"location":{"lat":"12.6000000","lon":"-45.3000000"}}',
    "VA000002": '{"code":"VA000002","count":2,"measuring":7,"date_measuring":"2020-08-01T10:00:01Z",'
            '"location":{"lat":"12.7500003","lon":null}}',
}

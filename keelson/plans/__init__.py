"""Jobs over whole tables, each a function of a session and an input folder.

    loads     dimension and fact loads, previews, the star refresh
    reruns    repeated loads, monthly backfill, resumable refresh
    audit     check suites, validation, the audit log, branch audits
    branches  branch reads and loads, live names, snapshots, publishing
    feeds     feed reads, union, dedup, feed reports and profiles
    changes   key matches, changed rows, upsert halves, orphan and cosmetic
              checks, dimension diffs
    reports   reports over the stored fact and dimensions
    approx    sketches: distinct counts, quantiles, heavy zones, samples
    models    learned estimates and forecasts
"""

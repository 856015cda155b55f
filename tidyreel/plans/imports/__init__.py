"""The customer import: load, profile, cleanse, deduplicate, quarantine and report."""

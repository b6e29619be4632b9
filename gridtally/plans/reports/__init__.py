"""The yearly and monthly carbon reports, and the runner that saves and publishes them."""

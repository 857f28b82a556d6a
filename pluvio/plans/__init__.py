"""Named queries over a tables folder (:mod:`pluvio.plans.queries`) and the jobs that store results (:mod:`pluvio.plans.jobs`)."""

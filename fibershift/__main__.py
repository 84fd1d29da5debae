from fibershift.cli import main

main()

from sectorpulse.cli import main

main()
